-- Each report date sees the activity staged up to its last run. Putting that date in front of
-- the account and record ids keeps these views apart, so that one fact can hold them all.
WITH runs AS (
    SELECT run_date AS _run_date, batch_id AS _batch_id,
           row_number() OVER (ORDER BY min(delivered_at), batch_id, run_date) AS turn
    FROM drop_lines GROUP BY run_date, batch_id
),
reports AS (SELECT _run_date AS report_date, max(turn) AS last_turn FROM runs GROUP BY ALL),
visible AS (
    SELECT * REPLACE (
        report_date || account_id AS account_id,
        concat(report_date, '=' || transaction_id) AS transaction_id,
        concat(report_date, '=' || payment_id) AS payment_id)
    FROM {{archived_records}}
    JOIN runs USING (_run_date, _batch_id) JOIN reports ON turn <= last_turn
),
stg_applications AS (
    FROM visible WHERE _source_file = 'applications.csv' AND _run_date = report_date
),
stg_accounts AS (FROM visible WHERE _source_file = 'accounts.csv' AND _run_date = report_date),
stg_transactions AS (FROM visible WHERE _source_file = 'transactions.csv'),
stg_payments AS (FROM visible WHERE _source_file = 'payments.csv'),
stg_delinquency AS (FROM visible WHERE _source_file = 'delinquency.csv')
FROM {{scorecard_comparison}}
