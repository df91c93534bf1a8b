-- The quality report of every drop, without its free-text details.
WITH records AS {{archived_records}},
stg_applications AS (FROM records WHERE _source_file = 'applications.csv'),
stg_accounts AS (FROM records WHERE _source_file = 'accounts.csv'),
stg_transactions AS (FROM records WHERE _source_file = 'transactions.csv'),
stg_payments AS (FROM records WHERE _source_file = 'payments.csv'),
stg_delinquency AS (FROM records WHERE _source_file = 'delinquency.csv'),
checks AS {{default_checks}},
counted AS (
    SELECT _run_date AS run_date, _batch_id AS batch_id, table_name, check_name, n_affected
    FROM (FROM {{dq_value_checks}} UNION ALL BY NAME FROM {{dq_duplicate_ids}})
),
headers AS (
    SELECT run_date, batch_id, file_name, list_distinct(flatten(list(DISTINCT names))) AS names
    FROM {{archived_files}} GROUP BY ALL
),
expected AS (
    FROM (SELECT DISTINCT run_date, batch_id FROM drop_lines)
    JOIN (SELECT table_name, table_name || '.csv' AS file_name, list(column_name) AS required
          FROM checks GROUP BY ALL) ON true
    LEFT JOIN headers USING (run_date, batch_id, file_name)
),
findings AS (
    SELECT run_date, batch_id, table_name,
           if(names IS NULL, 'file_exists', 'required_columns_missing') AS check_name,
           if(names IS NULL, 1, len([c FOR c IN required IF c NOT IN names])) AS n_affected
    FROM expected
    UNION ALL
    SELECT run_date, batch_id, table_name, 'extra_columns_present',
           len([c FOR c IN names IF c <> '' AND c NOT IN required]) AS extras
    FROM expected WHERE extras > 0
    UNION ALL
    SELECT run_date, batch_id, table_name, check_name, ifnull(n_affected, 0)
    FROM expected
    JOIN checks USING (table_name)
    LEFT JOIN counted USING (run_date, batch_id, table_name, check_name)
    WHERE kind IS NOT NULL AND column_name IN names
)
SELECT run_date, batch_id, table_name, check_name,
       if(check_name = 'extra_columns_present', 'INFO', 'ERROR') AS severity,
       severity = 'INFO' OR n_affected = 0 AS passed, n_affected
FROM findings
