WITH enlarged AS {{enlarged_staging}}
FROM (
    WITH stg_applications AS (FROM enlarged WHERE file_name = 'applications.csv'),
    stg_accounts AS (FROM enlarged WHERE file_name = 'accounts.csv'),
    stg_transactions AS (FROM enlarged WHERE file_name = 'transactions.csv'),
    stg_payments AS (FROM enlarged WHERE file_name = 'payments.csv'),
    stg_delinquency AS (FROM enlarged WHERE file_name = 'delinquency.csv')
    FROM {{application_performance}}
)
