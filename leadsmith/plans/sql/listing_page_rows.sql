-- Every listing page capture with its unit slug: lower-cased sector text, runs of characters other
-- than letters and digits turned into '_', edge '_' removed, 'secteur' when nothing is left.
SELECT CAST(page_id AS BIGINT) AS page_id, dept, sector,
       coalesce(nullif(regexp_replace(regexp_replace(lower(sector), '[^\p{L}\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g'), ''),
                'secteur') AS sector_slug,
       CAST(page_no AS INTEGER) AS page_no, CAST(fetched_at AS TIMESTAMP) AS fetched_at
FROM listing_pages
