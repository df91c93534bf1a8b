WITH lags(table_name, days_late) AS (
    SELECT 'transactions', first_run_date - transaction_date FROM {{current_transactions}}
    UNION ALL SELECT 'payments', first_run_date - payment_date FROM {{current_payments}}
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS arrived
    FROM lags WHERE days_late IS NOT NULL
)
SELECT table_name, greatest(days_late, 0) AS lag_days, count(*) AS records,
       max(arrived) AS share_arrived
FROM ranked
GROUP BY ALL
