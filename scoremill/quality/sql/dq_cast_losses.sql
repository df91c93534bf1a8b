WITH typed AS (
    SELECT *, if(column_name = 'amount', as_amount, as_integer) AS as_typed
    FROM {{judged_values}}
    WHERE column_name NOT IN ('scorecard_version', 'decision')
)
SELECT table_name, column_name,
       CASE WHEN raw IS NULL THEN 'missing'
            WHEN column_name LIKE '%date' THEN if(as_date IS NULL, 'nulled', 'kept')
            WHEN as_typed IS NULL THEN 'nulled'
            WHEN as_typed::DOUBLE = as_number THEN 'kept'
            WHEN as_typed = 0 THEN 'zeroed'
            ELSE 'altered' END AS outcome,
       count(*) AS value_count, min(raw) AS example
FROM typed
GROUP BY ALL
