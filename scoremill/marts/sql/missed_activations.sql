WITH approvals AS (
    SELECT a.application_id, a._run_date, scorecard_version,
           if(bool_or(c._run_date = a._run_date), 0, min(c._run_date) - a._run_date) AS delay
    FROM {{clean_applications}} a
    LEFT JOIN {{clean_accounts}} c ON c.application_id = a.application_id AND account_id IS NOT NULL
    WHERE a.application_id IS NOT NULL AND decision = 'approved'
    GROUP BY 1, 2, 3
)
SELECT _run_date, scorecard_version, count(*) AS approved,
       count(*) FILTER (delay = 0) AS same_day, count(*) FILTER (delay < 0) AS arrived_earlier,
       count(*) FILTER (delay > 0) AS arrived_later, count(*) - count(delay) AS never_activated,
       avg(delay) FILTER (delay > 0) AS avg_delay_days
FROM approvals
GROUP BY ALL
