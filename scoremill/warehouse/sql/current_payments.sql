SELECT *, min(_run_date) OVER (PARTITION BY payment_id) AS first_run_date
FROM {{clean_payments}}
WHERE payment_id IS NOT NULL
QUALIFY _run_date = max(_run_date) OVER (PARTITION BY payment_id)
