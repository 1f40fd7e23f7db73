-- The capture later jobs use per page key: listing pages by unit and page number (latest fetched_at, then
-- larger page_id), detail pages by stripped url and search pages by lookup key (latest fetched_at).
WITH listing AS (
    SELECT dept || '|' ||
           coalesce(nullif(regexp_replace(regexp_replace(lower(sector), '[^\p{L}\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g'), ''),
                    'secteur') || '|' || CAST(page_no AS VARCHAR) AS page_key,
           fetched_at, html IS NULL AS html_null, page_id
    FROM listing_pages
),
detail AS (
    SELECT regexp_replace(url, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS page_key,
           fetched_at, html IS NULL AS html_null
    FROM detail_pages
)
SELECT 'listing' AS kind, page_key, fetched_at, html_null FROM listing
QUALIFY row_number() OVER (PARTITION BY page_key ORDER BY fetched_at DESC, page_id DESC) = 1
UNION ALL
SELECT 'detail', page_key, max(fetched_at), arg_max(html_null, fetched_at) FROM detail GROUP BY page_key
UNION ALL
SELECT 'search', lookup_key, max(fetched_at), arg_max(html IS NULL, fetched_at) FROM search_pages GROUP BY lookup_key
