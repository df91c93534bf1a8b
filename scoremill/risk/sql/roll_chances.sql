-- Each version's chance of moving between any two states. The version is in a list, named v,
-- so that a null one still joins.
WITH moves AS (SELECT *, [scorecard_version] AS v FROM {{delinquency_roll_rates}}),
states AS (
    SELECT v, unnest(['current', '30', '60', '90', 'default']) AS state FROM moves GROUP BY v
)
SELECT a.v, a.state AS source, b.state AS target,
       ifnull(sum(if(to_state = b.state, accounts, 0)) / sum(accounts), (a.state = b.state)::INT)
           AS chance
FROM states a
JOIN states b USING (v)
LEFT JOIN moves m ON m.v = a.v AND from_state = a.state
GROUP BY 1, 2, 3
