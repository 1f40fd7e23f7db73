-- Current state per unit of the ledger records: the record with the highest seq, whole.
SELECT dept, sector_slug, status, CAST("rows" AS BIGINT) AS "rows", CAST(seq AS BIGINT) AS seq
FROM ledger_events
QUALIFY row_number() OVER (PARTITION BY dept, sector_slug ORDER BY seq DESC) = 1
