SELECT _run_date AS run_date, _batch_id AS batch_id, 'stg_' || s.table_name AS table_name,
       count(*) AS inserted_rows
FROM {{staged_rows}} s
GROUP BY ALL
