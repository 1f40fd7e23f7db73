-- Department codes of the list: each line cut at its first '#', stripped of Unicode whitespace, blanks dropped.
SELECT CAST(pos AS INTEGER) AS pos, dept
FROM (
    SELECT pos,
           regexp_replace(split_part(line, '#', 1),
                          '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS dept
    FROM dept_lines
)
WHERE dept <> ''
