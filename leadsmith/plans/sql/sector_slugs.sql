-- Every distinct sector text of the listing pages and of the stripped sector list, with its unit slug:
-- lower-cased, runs of characters other than letters and digits turned into '_', edge '_' removed,
-- 'secteur' when nothing is left.
WITH listed AS (
    SELECT regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS sector
    FROM sector_lines
),
texts AS (
    SELECT sector FROM listing_pages
    UNION
    SELECT sector FROM listed WHERE sector <> ''
)
SELECT sector,
       coalesce(nullif(regexp_replace(regexp_replace(lower(sector), '[^\p{L}\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g'), ''),
                'secteur') AS slug
FROM texts
