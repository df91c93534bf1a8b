WITH RECURSIVE chances AS {{roll_chances}},
closing AS (SELECT *, [scorecard_version] AS v FROM {{month_end_states}} WHERE is_last),
book(v, months_ahead, state, expected_accounts) AS (
    SELECT v, 0::BIGINT, state, count(account_id)::DOUBLE
    FROM (SELECT DISTINCT v, source AS state FROM chances) LEFT JOIN closing USING (v, state)
    GROUP BY ALL
    UNION ALL
    SELECT v, months_ahead + 1, target, sum(expected_accounts * chance)
    FROM book JOIN chances USING (v) WHERE source = state AND months_ahead < 12 GROUP BY ALL
)
SELECT v[1] AS scorecard_version, months_ahead, state, expected_accounts FROM book
