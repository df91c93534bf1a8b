WITH children(table_name, _run_date, parent, parent_id) AS (
    SELECT 'accounts', _run_date, 'applications', application_id FROM {{clean_accounts}}
    UNION ALL SELECT 'transactions', _run_date, 'accounts', account_id FROM {{clean_transactions}}
    UNION ALL SELECT 'payments', _run_date, 'accounts', account_id FROM {{clean_payments}}
    UNION ALL SELECT 'delinquency', _run_date, 'accounts', account_id FROM {{clean_delinquency}}
), parents AS {{staged_rows}},
classed AS (
    SELECT c.*, (
        SELECT min(CASE sign(p._run_date - c._run_date) WHEN 0 THEN 1 WHEN -1 THEN 2 ELSE 3 END)
        FROM parents p WHERE p.table_name = c.parent AND p.record_id = c.parent_id
    ) AS class
    FROM children c
)
SELECT table_name, _run_date, count(*) AS child_rows,
       count(*) FILTER (parent_id IS NULL) AS null_keys,
       count(*) FILTER (class = 1) AS same_day,
       count(*) FILTER (class = 2) AS parent_earlier,
       count(*) FILTER (class = 3) AS parent_later,
       count(parent_id) FILTER (class IS NULL) AS orphans
FROM classed
GROUP BY ALL
