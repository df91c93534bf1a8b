SELECT transaction_id, account_id, transaction_date, amount,
       min(_run_date) OVER (PARTITION BY transaction_id) AS first_run_date,
       max(_run_date) OVER (PARTITION BY transaction_id) AS last_run_date
FROM {{clean_transactions}}
WHERE transaction_id IS NOT NULL
QUALIFY _run_date = last_run_date
