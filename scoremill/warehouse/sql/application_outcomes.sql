WITH last_snapshots AS (
    FROM {{clean_delinquency}} QUALIFY _run_date = max(_run_date) OVER (PARTITION BY account_id)
)
SELECT a.*, count(c.account_id) AS accounts, count(c.account_id) > 0 AS activated,
       coalesce(max(s.days_past_due), 0) AS days_past_due,
       count(*) FILTER (s.default_flag = 1) > 0 AS defaulted
FROM {{current_applications}} a
LEFT JOIN {{current_accounts}} c ON c.application_id = a.application_id
LEFT JOIN last_snapshots s ON s.account_id = c.account_id
GROUP BY ALL
