SELECT account_id, application_id, activation_date,
       min(_run_date) OVER (PARTITION BY account_id) AS opened_on
FROM {{clean_accounts}}
WHERE account_id IS NOT NULL
QUALIFY _run_date = max(_run_date) OVER (PARTITION BY account_id)
