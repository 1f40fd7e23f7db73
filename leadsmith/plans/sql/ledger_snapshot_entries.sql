-- One row per unit entry of the saved ledger files; unreadable bodies and old-format departments
-- (a status key and no secteurs key) give nothing.
WITH bodies AS (
    SELECT snapshot_id, CAST(body AS JSON) AS doc
    FROM ledger_snapshots
    WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
),
departments AS (
    SELECT snapshot_id, doc, unnest(json_keys(doc)) AS dept FROM bodies
),
entries AS (
    SELECT snapshot_id, dept, json_extract(doc, '$."' || dept || '"') AS entry FROM departments
),
new_form AS (
    SELECT snapshot_id, dept, json_extract(entry, '$.secteurs') AS sectors
    FROM entries
    WHERE json_type(entry) = 'OBJECT' AND list_contains(json_keys(entry), 'secteurs')
),
units AS (
    SELECT snapshot_id, dept, sectors, unnest(json_keys(sectors)) AS sector_slug FROM new_form
),
leaves AS (
    SELECT snapshot_id, dept, sector_slug, json_extract(sectors, '$."' || sector_slug || '"') AS leaf FROM units
)
SELECT CAST(snapshot_id AS BIGINT) AS snapshot_id, dept, sector_slug, leaf ->> 'status' AS status,
       TRY_CAST(leaf ->> 'rows' AS BIGINT) AS "rows",
       CAST(try_strptime(leaf ->> 'updated_at', '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS updated_at
FROM leaves
