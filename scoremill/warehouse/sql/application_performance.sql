WITH opened AS {{clean_accounts}},
snapshots AS (
    SELECT application_id, opened._run_date, days_past_due, default_flag
    FROM opened LEFT JOIN {{clean_delinquency}} USING (account_id)
),
joined AS (
    FROM {{clean_applications}}
    LEFT JOIN opened USING (application_id, _run_date)
    LEFT JOIN {{transaction_summary}} USING (application_id, _run_date)
    LEFT JOIN {{payment_summary}} USING (application_id, _run_date)
    LEFT JOIN snapshots USING (application_id, _run_date)
)
FROM {{fact_columns}}
