WITH activity(table_name, record_id, account_id, event_date) AS (
    SELECT 'transactions', * FROM {{clean_transactions}}
    UNION ALL SELECT 'payments', * FROM {{clean_payments}}
), marked AS (
    SELECT *, _run_date < max(_run_date) OVER (PARTITION BY table_name, record_id) AS superseded
    FROM activity WHERE record_id IS NOT NULL
)
SELECT table_name, record_id, count(*) AS deliveries,
       min(_run_date) AS first_run_date, max(_run_date) AS last_run_date,
       count(DISTINCT (account_id, event_date, amount)) > 1 AS conflicting,
       ifnull(sum(amount) FILTER (superseded), 0)::DECIMAL(28, 2) AS excess_amount
FROM marked
GROUP BY ALL
HAVING deliveries > 1
