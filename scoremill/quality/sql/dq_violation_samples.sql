FROM (
    SELECT table_name, _run_date, _batch_id, check_name, raw AS bad_value, count(*) AS occurrences
    FROM {{judged_values}} WHERE failed GROUP BY ALL
    UNION ALL
    FROM {{id_occurrences}} WHERE occurrences > 1
)
QUALIFY NOT regexp_matches(check_name, '^(out_of_range|duplicate_id)')
     OR 10 >= row_number() OVER (
            PARTITION BY table_name, _run_date, _batch_id, check_name
            ORDER BY bad_value NULLS FIRST)
