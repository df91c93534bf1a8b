WITH earlier AS {{clean_rows}},
enlarged AS {{enlarged_staging}},
later AS (
    WITH stg_applications AS (FROM enlarged WHERE file_name = 'applications.csv'),
    stg_accounts AS (FROM enlarged WHERE file_name = 'accounts.csv'),
    stg_transactions AS (FROM enlarged WHERE file_name = 'transactions.csv'),
    stg_payments AS (FROM enlarged WHERE file_name = 'payments.csv'),
    stg_delinquency AS (FROM enlarged WHERE file_name = 'delinquency.csv')
    FROM {{clean_rows}}
),
named AS (
    SELECT DISTINCT 'clean_' || _source_file[:-5] AS table_name, _run_date
    FROM {{archived_records}}
)
SELECT table_name, _run_date, count(*) FILTER (earlier.content IS NULL) AS inserted,
       count(earlier.content) FILTER (earlier.content IS DISTINCT FROM later.content) AS updated,
       count(*) FILTER (earlier.content IS NOT DISTINCT FROM later.content) AS unchanged,
       count(*) AS rows_after
FROM later
JOIN named USING (table_name, _run_date)
LEFT JOIN earlier USING (table_name, _run_date, row_key)
GROUP BY ALL
