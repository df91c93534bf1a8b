SELECT run_date, scorecard_version, product, channel, segment, count(*) AS snapshots,
       (20 * sum(days_past_due) + sign(sum(days_past_due)) * count(days_past_due))
           // nullif(2 * count(days_past_due), 0) / 10 AS delinquency_severity_score
FROM {{report_group_accounts}} JOIN {{clean_delinquency}} USING (account_id)
GROUP BY 1, 2, 3, 4, 5
