SELECT 'clean_' || s.table_name AS table_name, _run_date, count(*) AS staged_rows,
       count(DISTINCT [record_id]) AS clean_rows, staged_rows - clean_rows AS superseded_rows,
       max(_ingested_at) AS last_ingested_at
FROM {{staged_rows}} s
GROUP BY s.table_name, _run_date
