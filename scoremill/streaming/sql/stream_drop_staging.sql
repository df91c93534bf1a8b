SELECT 'stg_' || file_name[:-5] AS table_name, run_date AS _run_date, batch_id AS _batch_id,
       count(*) AS staged_rows,
       sum(len([p FOR p IN list_zip(names, fields) IF p[1] <> '' AND p[2] IS NOT NULL]))::BIGINT
           AS filled_values
FROM {{archived_files}}
WHERE is_record AND file_name IN
      ('applications.csv', 'accounts.csv', 'transactions.csv', 'payments.csv', 'delinquency.csv')
GROUP BY ALL
