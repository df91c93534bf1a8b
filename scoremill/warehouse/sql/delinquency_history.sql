WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY account_id ORDER BY _run_date)
           - row_number() OVER (
               PARTITION BY account_id, days_past_due, default_flag ORDER BY _run_date) AS island
    FROM {{clean_delinquency}}
    WHERE account_id IS NOT NULL
)
SELECT account_id, min(_run_date) AS valid_from,
       lead(min(_run_date)) OVER (PARTITION BY account_id ORDER BY min(_run_date)) AS valid_to,
       days_past_due, default_flag, count(*) AS snapshots, valid_to IS NULL AS is_current
FROM islands
GROUP BY account_id, days_past_due, default_flag, island
