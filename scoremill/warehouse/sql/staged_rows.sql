-- All five staging tables in one, each row with its table's name and its key as record_id.
SELECT 'applications' AS table_name, application_id AS record_id, * FROM stg_applications
UNION ALL BY NAME
SELECT 'accounts' AS table_name, account_id AS record_id, * FROM stg_accounts
UNION ALL BY NAME
SELECT 'transactions' AS table_name, transaction_id AS record_id, * FROM stg_transactions
UNION ALL BY NAME
SELECT 'payments' AS table_name, payment_id AS record_id, * FROM stg_payments
UNION ALL BY NAME
SELECT 'delinquency' AS table_name, account_id AS record_id, * FROM stg_delinquency
