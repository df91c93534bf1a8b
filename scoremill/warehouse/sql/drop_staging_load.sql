SELECT run_date, batch_id, 'stg_' || file_name[:-5] AS table_name,
       count(*) FILTER (is_record) AS inserted_rows, inserted_rows AS stored_rows
FROM {{archived_files}}
WHERE file_name IN
      ('applications.csv', 'accounts.csv', 'transactions.csv', 'payments.csv', 'delinquency.csv')
GROUP BY run_date, batch_id, file_name
