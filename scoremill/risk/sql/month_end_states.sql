-- Each booked account's arrears state in every month from its first snapshot on.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(_run_date)), max(_run_date), INTERVAL 1 MONTH))::DATE AS state_month
    FROM stg_delinquency
)
SELECT account_id, scorecard_version, state_month,
       state_month = (SELECT max(state_month) FROM months) AS is_last,
       CASE WHEN default_flag = 1 THEN 'default'
            WHEN days_past_due >= 30 THEN least(days_past_due // 30 * 30, 90)::VARCHAR
            ELSE 'current' END AS state
FROM {{booked_accounts}}
JOIN {{clean_delinquency}} USING (account_id)
JOIN months ON _run_date <= last_day(state_month)
QUALIFY _run_date = max(_run_date) OVER (PARTITION BY account_id, state_month)
