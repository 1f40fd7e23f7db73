-- Current ledger: per unit the whole record with the highest seq, time cut to whole seconds.
SELECT dept, sector_slug, status, CAST("rows" AS BIGINT) AS "rows",
       CAST(date_trunc('second', updated_at) AS TIMESTAMP) AS updated_at, CAST(seq AS BIGINT) AS seq
FROM ledger_events
QUALIFY row_number() OVER (PARTITION BY dept, sector_slug ORDER BY seq DESC) = 1
