-- Grid units still to run, for both settings of retry_failed: current status not done, and not failed
-- unless retrying; units never recorded or left in_progress always run.
WITH depts AS (
    SELECT DISTINCT dept
    FROM (
        SELECT regexp_replace(split_part(line, '#', 1),
                              '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS dept
        FROM dept_lines
    )
    WHERE dept <> ''
),
lines AS (
    SELECT pos,
           regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS sector
    FROM sector_lines
),
slugged AS (
    SELECT pos, sector,
           coalesce(nullif(regexp_replace(regexp_replace(lower(sector), '[^\p{L}\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g'), ''),
                    'secteur') AS sector_slug
    FROM lines
    WHERE sector <> ''
),
secs AS (
    SELECT sector_slug, arg_min(sector, pos) AS sector FROM slugged GROUP BY sector_slug
),
current AS (
    SELECT dept, sector_slug, status
    FROM ledger_events
    QUALIFY row_number() OVER (PARTITION BY dept, sector_slug ORDER BY seq DESC) = 1
)
SELECT d.dept, s.sector_slug, s.sector, r.retry_failed
FROM depts d
CROSS JOIN secs s
CROSS JOIN (VALUES (false), (true)) AS r(retry_failed)
LEFT JOIN current c ON c.dept = d.dept AND c.sector_slug = s.sector_slug
WHERE c.status IS NULL OR (c.status <> 'done' AND (r.retry_failed OR c.status <> 'failed'))
