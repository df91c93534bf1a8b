SELECT scorecard_version, date_trunc('month', opened_on)::DATE AS cohort_month, age_days,
       count(*) AS observed, count(*) FILTER (days_to_default <= age_days) AS defaults,
       defaults / observed AS default_rate
FROM (SELECT *, unnest(generate_series(0, days_observed, 15)) AS age_days FROM {{account_lives}})
GROUP BY 1, 2, 3
