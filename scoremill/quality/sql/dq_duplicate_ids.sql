SELECT table_name, _run_date, _batch_id, check_name, max(occurrences) = 1 AS passed,
       sum(if(occurrences > 1, occurrences, 0))::BIGINT AS n_affected,
       count(*) FILTER (occurrences > 1) AS repeated_ids
FROM {{id_occurrences}}
GROUP BY ALL
