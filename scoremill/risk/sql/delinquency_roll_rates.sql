WITH moves AS (
    SELECT scorecard_version, state_month AS roll_month,
           lag(state) OVER (PARTITION BY account_id ORDER BY state_month) AS from_state,
           state AS to_state
    FROM {{month_end_states}}
    QUALIFY from_state IS NOT NULL
)
SELECT *, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY scorecard_version, roll_month, from_state)
           AS roll_rate
FROM moves
GROUP BY 1, 2, 3, 4
