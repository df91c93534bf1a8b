WITH cells AS (
    SELECT 'applications' AS table_name, * FROM stg_applications
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'accounts', * FROM stg_accounts
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'transactions', * FROM stg_transactions
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'payments', * FROM stg_payments
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'delinquency', * FROM stg_delinquency
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^[^_]')))
), counted AS (
    SELECT table_name, column_name, date_trunc('month', _run_date)::DATE AS run_month, raw,
           count(raw) OVER (PARTITION BY table_name, column_name, run_month, raw) AS frequency
    FROM cells
)
SELECT table_name, column_name, run_month, count(*) AS row_count,
       count(*) - count(raw) AS null_count, count(DISTINCT raw) AS distinct_count,
       min(length(raw)) AS min_length, max(length(raw)) AS max_length,
       first(raw ORDER BY frequency DESC, raw) AS top_value, max(frequency) AS top_count
FROM counted
GROUP BY ALL
