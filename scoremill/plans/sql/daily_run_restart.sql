WITH records AS {{archived_records}},
stg_applications AS (FROM records WHERE _source_file = 'applications.csv'),
stg_accounts AS (FROM records WHERE _source_file = 'accounts.csv'),
stg_transactions AS (FROM records WHERE _source_file = 'transactions.csv'),
stg_payments AS (FROM records WHERE _source_file = 'payments.csv'),
stg_delinquency AS (FROM records WHERE _source_file = 'delinquency.csv'),
cleaned AS (
    SELECT _run_date AS run_date, sum(clean_rows)::BIGINT AS kept
    FROM {{clean_layer_rebuild}} GROUP BY ALL
)
SELECT run_date, batch_id, 'failed' AS status_after_stop, 'success' AS final_status,
       ifnull(kept, 0) AS clean_rows, count(_run_date) AS fact_rows,
       ifnull(sum(txn_amount_30d), 0)::DECIMAL(28, 2) AS txn_amount
FROM (SELECT DISTINCT run_date, batch_id FROM drop_lines)
LEFT JOIN cleaned USING (run_date)
LEFT JOIN {{application_performance}} ON _run_date = run_date
GROUP BY ALL
