WITH snapshots AS (
    SELECT account_id, _run_date, days_past_due, default_flag,
           (default_flag = 1 OR days_past_due >= 30) IS TRUE AS behind
    FROM {{clean_delinquency}} WHERE account_id IS NOT NULL
), lapses AS (
    SELECT *, (SELECT min(later._run_date) FROM snapshots later
               WHERE later.account_id = own.account_id AND later._run_date > own._run_date
                 AND NOT later.behind) AS cured_on
    FROM snapshots own WHERE behind
)
SELECT scorecard_version, account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY min(_run_date)) AS episode,
       min(_run_date) AS started_on, cured_on,
       if(bool_or(default_flag = 1), 'default',
          (least(max(days_past_due) // 30, 3) * 30)::VARCHAR) AS worst_state,
       ifnull(cured_on, (SELECT max(_run_date) FROM stg_delinquency)) - started_on
           AS days_in_arrears
FROM lapses LEFT JOIN {{booked_accounts}} USING (account_id)
GROUP BY scorecard_version, account_id, cured_on
