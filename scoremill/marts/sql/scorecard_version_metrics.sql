WITH facts AS (
    SELECT *, struct_pack(scorecard_version, run_date := _run_date) AS cohort
    FROM {{application_performance}} WHERE scorecard_version IS NOT NULL
)
SELECT scorecard_version, run_date, total_applications, approval_rate_pct AS approval_rate,
       ifnull(activation_rate_pct, 0) AS activation_rate, avg_credit_score,
       default_rate_pct AS default_rate, ifnull(avg_spend_amount_30d, 0) AS avg_spend_amount,
       ifnull(avg_payment_amount_30d, 0) AS avg_payment_amount
FROM {{cohort_kpis}}
