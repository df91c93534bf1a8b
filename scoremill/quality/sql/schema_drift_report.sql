WITH cells AS (
    SELECT run_date, batch_id, file_name, is_record,
           unnest(names) AS column_name, unnest(fields) AS field
    FROM {{archived_files}}
), deliveries AS (
    SELECT file_name, count(DISTINCT (run_date, batch_id)) AS drops FROM drop_lines GROUP BY ALL
)
SELECT file_name, column_name, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       count(DISTINCT (run_date, batch_id)) AS drops_with, drops - drops_with AS drops_without,
       count(field) FILTER (is_record) AS filled_values
FROM cells JOIN deliveries USING (file_name)
WHERE column_name <> ''
GROUP BY file_name, column_name, drops
