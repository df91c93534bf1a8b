SELECT table_name, _run_date, _batch_id, record_id,
       array_to_string(
           list_sort(list(if(failed, check_name, NULL))
               || [if(record_id IS NULL, 'missing_id', NULL)]),
           ',') AS reasons
FROM {{judged_values}}
GROUP BY row_id, table_name, _run_date, _batch_id, record_id
HAVING bool_or(failed) OR record_id IS NULL
