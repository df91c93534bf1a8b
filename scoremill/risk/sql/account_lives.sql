-- Each booked account with the days it has been observed and the days to its first default.
SELECT account_id, scorecard_version, opened_on,
       (SELECT max(_run_date) FROM stg_delinquency) - opened_on AS days_observed,
       min(_run_date) FILTER (default_flag = 1) - opened_on AS days_to_default
FROM {{booked_accounts}} LEFT JOIN {{clean_delinquency}} USING (account_id)
GROUP BY 1, 2, 3
