-- Standalone 14- and 9-digit tokens of each detail page's raw html: the word runs (letters, digits, '_')
-- that are exactly 14 or 9 ASCII digits, in order with repeats, and the first of each ('' when none).
WITH words AS (
    SELECT url, fetched_at, regexp_extract_all(coalesce(html, ''), '[\p{L}\p{N}_]+') AS w
    FROM detail_pages
),
tokens AS (
    SELECT url, fetched_at,
           list_filter(w, lambda t: regexp_full_match(t, '[0-9]{14}')) AS tokens14,
           list_filter(w, lambda t: regexp_full_match(t, '[0-9]{9}')) AS tokens9
    FROM words
)
SELECT url, fetched_at, tokens14, tokens9,
       coalesce(tokens14[1], '') AS first14, coalesce(tokens9[1], '') AS first9
FROM tokens
