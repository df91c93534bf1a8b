WITH sent(table_name, _run_date, raw) AS (
    SELECT 'transactions', _run_date, amount FROM stg_transactions
    UNION ALL SELECT 'payments', _run_date, amount FROM stg_payments
), kept(table_name, _run_date, account_id, amount) AS (
    SELECT 'transactions', _run_date, account_id, amount FROM {{clean_transactions}}
    UNION ALL SELECT 'payments', _run_date, account_id, amount FROM {{clean_payments}}
), uses AS (
    SELECT opened.account_id, count(*) AS fact_rows
    FROM {{clean_accounts}} opened
    JOIN {{application_performance}} USING (application_id, _run_date)
    GROUP BY ALL
), sent_totals AS (
    SELECT table_name, _run_date, ifnull(sum(as_amount), 0) AS sent
    FROM sent LEFT JOIN {{text_readings}} USING (raw)
    GROUP BY ALL
), bridge AS (
    SELECT table_name, _run_date, sent AS staged_amount,
           sent - ifnull(sum(amount), 0) AS superseded_amount,
           sum(amount) AS clean_amount,
           sum(amount) FILTER (fact_rows IS NULL) AS unreported_amount,
           sum(amount::DECIMAL(28, 2) * (fact_rows - 1)) AS repeated_amount,
           sum(amount::DECIMAL(28, 2) * fact_rows) AS fact_amount
    FROM kept LEFT JOIN uses USING (account_id) JOIN sent_totals USING (table_name, _run_date)
    GROUP BY table_name, _run_date, sent
)
SELECT table_name, _run_date, ifnull(COLUMNS('_amount'), 0)::DECIMAL(28, 2) FROM bridge
