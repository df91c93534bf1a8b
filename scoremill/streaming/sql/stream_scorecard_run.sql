WITH records AS {{archived_records}},
loads AS (
    SELECT run_date, count(*) AS logged_files, sum(inserted_rows)::BIGINT AS logged_rows
    FROM {{drop_staging_load}} GROUP BY run_date
),
stg_applications AS (FROM records WHERE _source_file = 'applications.csv'),
stg_accounts AS (FROM records WHERE _source_file = 'accounts.csv'),
stg_transactions AS (FROM records WHERE _source_file = 'transactions.csv'),
stg_payments AS (FROM records WHERE _source_file = 'payments.csv'),
stg_delinquency AS (FROM records WHERE _source_file = 'delinquency.csv')
FROM {{scorecard_comparison}} JOIN loads USING (run_date)
