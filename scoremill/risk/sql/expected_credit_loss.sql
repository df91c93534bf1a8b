-- Follows one account forward from each state, and stops a path where it first meets default.
WITH RECURSIVE chances AS {{roll_chances}},
paths(v, state, months_ahead, reached, mass) AS (
    SELECT DISTINCT v, source, 0, source, 1::DOUBLE FROM chances
    UNION ALL
    SELECT v, state, months_ahead + 1, target, sum(mass * chance)
    FROM paths JOIN chances USING (v)
    WHERE source = reached AND reached <> 'default' AND months_ahead < 12 GROUP BY ALL
),
risks AS (SELECT v, state, sum(mass) AS risk FROM paths WHERE reached = 'default' GROUP BY ALL),
movements AS (
    SELECT account_id, amount FROM {{current_transactions}}
    UNION ALL SELECT account_id, -amount FROM {{current_payments}}
),
closing AS (
    SELECT account_id, [scorecard_version] AS v, ifnull(last_state, 'current') AS state,
           greatest(sum(amount), 0) AS owed
    FROM {{booked_accounts}}
    LEFT JOIN (SELECT account_id, state AS last_state FROM {{month_end_states}} WHERE is_last)
        USING (account_id)
    LEFT JOIN movements USING (account_id)
    GROUP BY ALL
)
SELECT v[1] AS scorecard_version, state, count(*) AS accounts,
       sum(owed)::DECIMAL(28, 2) AS exposure, risk AS default_probability,
       exposure * risk * 0.8 AS expected_loss
FROM closing LEFT JOIN risks USING (v, state)
GROUP BY v, state, risk
