-- Every listed department with every listed sector slug, each unit once, with the first positions.
WITH depts AS (
    SELECT dept, CAST(min(pos) AS INTEGER) AS dept_pos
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
slugged AS (
    SELECT pos, sector,
           coalesce(nullif(regexp_replace(regexp_replace(lower(sector), '[^\p{L}\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g'), ''),
                    'secteur') AS sector_slug
    FROM lines
    WHERE sector <> ''
),
secs AS (
    SELECT sector_slug, arg_min(sector, pos) AS sector, CAST(min(pos) AS BIGINT) AS sector_pos
    FROM slugged
    GROUP BY sector_slug
)
SELECT d.dept, s.sector_slug, s.sector, d.dept_pos, s.sector_pos
FROM depts d CROSS JOIN secs s
