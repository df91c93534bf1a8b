-- All five clean tables in one: each row's table, key, run date and other values as text.
SELECT 'clean_applications' AS table_name, [application_id] AS row_key, _run_date,
       [scorecard_version, decision, bureau_score::VARCHAR, product, channel, segment] AS content
FROM {{clean_applications}}
UNION ALL
SELECT 'clean_accounts', [account_id], _run_date, [application_id, activation_date::VARCHAR]
FROM {{clean_accounts}}
UNION ALL
SELECT 'clean_transactions', [transaction_id], _run_date,
       [account_id, transaction_date::VARCHAR, amount::VARCHAR]
FROM {{clean_transactions}}
UNION ALL
SELECT 'clean_payments', [payment_id], _run_date,
       [account_id, payment_date::VARCHAR, amount::VARCHAR]
FROM {{clean_payments}}
UNION ALL
SELECT 'clean_delinquency', [account_id], _run_date, [days_past_due::VARCHAR, default_flag::VARCHAR]
FROM {{clean_delinquency}}
