-- The distinct accounts of each group of the daily report.
SELECT DISTINCT _run_date AS run_date, scorecard_version, product, channel, segment, account_id
FROM {{application_performance}}
