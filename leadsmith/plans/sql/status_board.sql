-- Every planned unit in grid order with its current ledger status, rows and time; 'à faire' when unrecorded.
WITH depts AS (
    SELECT dept, min(pos) AS dept_pos
    FROM (
        SELECT pos,
               regexp_replace(split_part(line, '#', 1),
                              '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS dept
        FROM dept_lines
    )
    WHERE dept <> ''
    GROUP BY dept
),
lines AS (
    SELECT pos,
           regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS sector
    FROM sector_lines
),
secs AS (
    SELECT coalesce(nullif(regexp_replace(regexp_replace(lower(sector), '[^\p{L}\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g'), ''),
                    'secteur') AS sector_slug, min(pos) AS sector_pos
    FROM lines
    WHERE sector <> ''
    GROUP BY 1
),
current AS (
    SELECT dept, sector_slug, status, "rows", date_trunc('second', updated_at) AS updated_at
    FROM ledger_events
    QUALIFY row_number() OVER (PARTITION BY dept, sector_slug ORDER BY seq DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY d.dept_pos, s.sector_pos) AS BIGINT) AS position,
       d.dept, s.sector_slug, coalesce(c.status, 'à faire') AS status, CAST(c."rows" AS BIGINT) AS "rows",
       CAST(c.updated_at AS TIMESTAMP) AS updated_at
FROM depts d
CROSS JOIN secs s
LEFT JOIN current c ON c.dept = d.dept AND c.sector_slug = s.sector_slug
