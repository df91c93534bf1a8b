WITH verdicts AS (
    SELECT run_date, batch_id, count(*) AS checks, count(*) FILTER (NOT passed) AS failed_checks,
           bool_and(passed) AS passed
    FROM {{drop_checks}} GROUP BY ALL
), sizes AS (
    SELECT run_date, batch_id, sum(inserted_rows)::BIGINT AS records
    FROM {{drop_staging_load}} GROUP BY ALL
)
SELECT verdicts.*, if(passed, records, 0) AS staged_rows,
       if(passed, 0, ifnull(records, 0)) AS held_rows
FROM verdicts LEFT JOIN sizes USING (run_date, batch_id)
