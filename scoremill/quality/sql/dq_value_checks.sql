SELECT table_name, _run_date, _batch_id, check_name,
       NOT bool_or(failed) AS passed, count(*) FILTER (failed) AS n_affected
FROM {{judged_values}}
GROUP BY ALL
