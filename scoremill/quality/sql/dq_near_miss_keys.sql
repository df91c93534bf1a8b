WITH used(table_name, column_name, id) AS (
    SELECT 'accounts', 'application_id', application_id, _run_date FROM {{clean_accounts}}
    UNION ALL SELECT 'transactions', 'account_id', account_id, _run_date FROM {{clean_transactions}}
    UNION ALL SELECT 'payments', 'account_id', account_id, _run_date FROM {{clean_payments}}
    UNION ALL SELECT 'delinquency', 'account_id', account_id, _run_date FROM {{clean_delinquency}}
), known(column_name, parent_id) AS (
    SELECT 'application_id', application_id FROM stg_applications
    UNION SELECT 'account_id', account_id FROM stg_accounts
)
SELECT table_name, column_name, id AS value, count(*) AS row_count,
       min(_run_date) AS first_run_date, max(_run_date) AS last_run_date,
       min(parent_id) AS probably_meant
FROM used JOIN known USING (column_name)
WHERE lower(trim(id, ' ' || chr(9) || chr(160))) = lower(trim(parent_id, ' ' || chr(9) || chr(160)))
GROUP BY 1, 2, 3
HAVING count(DISTINCT parent_id) = 1 AND probably_meant <> id
