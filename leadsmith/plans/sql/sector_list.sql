-- Sector texts of the list: lines stripped of Unicode whitespace, blanks dropped; '#' is ordinary text.
SELECT CAST(pos AS BIGINT) AS pos, sector
FROM (
    SELECT pos,
           regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS sector
    FROM sector_lines
)
WHERE sector <> ''
