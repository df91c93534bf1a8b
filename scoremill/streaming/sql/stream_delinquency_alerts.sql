WITH compared AS (
    SELECT account_id, _run_date,
           ifnull(days_past_due, 0) AS days_now, ifnull(default_flag, 0) AS flag_now,
           ifnull(lag(days_past_due) OVER history, 0) AS previous_days,
           ifnull(lag(default_flag) OVER history, 0) AS previous_flag
    FROM {{clean_delinquency}}
    WHERE account_id IS NOT NULL
    WINDOW history AS (PARTITION BY account_id ORDER BY _run_date)
)
SELECT account_id, _run_date,
       CASE WHEN flag_now = 1 AND previous_flag <> 1 THEN 'default'
            WHEN days_now > previous_days THEN 'worsened' END AS alert_type,
       previous_days, days_now AS days_past_due
FROM compared
WHERE alert_type IS NOT NULL
