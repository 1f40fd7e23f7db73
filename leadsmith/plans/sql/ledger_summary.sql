-- Done, failed and other units per department of the current ledger, plus a total row with dept null.
WITH current AS (
    SELECT dept, sector_slug, status
    FROM ledger_events
    QUALIFY row_number() OVER (PARTITION BY dept, sector_slug ORDER BY seq DESC) = 1
)
SELECT dept,
       CAST(count(*) FILTER (WHERE status = 'done') AS BIGINT) AS done,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status NOT IN ('done', 'failed')) AS BIGINT) AS in_progress
FROM current
GROUP BY ROLLUP (dept)
