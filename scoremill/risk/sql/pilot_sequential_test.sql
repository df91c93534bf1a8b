WITH compared AS (
    FROM {{application_outcomes}} WHERE scorecard_version IN ('existing', 'pilot')
), trials AS (
    SELECT applied_date AS tried_on, scorecard_version = 'pilot' AS is_pilot,
           unnest(['approval', 'activation', 'default']) AS metric_name,
           unnest([approved, if(approved, activated, NULL), defaulted]) AS hit
    FROM compared
), looks AS (
    SELECT applied_date, metric_name,
           count(hit) FILTER (NOT is_pilot) AS existing_trials,
           count(*) FILTER (hit AND NOT is_pilot) AS existing_hits,
           count(hit) FILTER (is_pilot) AS pilot_trials,
           count(*) FILTER (hit AND is_pilot) AS pilot_hits,
           pilot_hits / nullif(pilot_trials, 0) - existing_hits / nullif(existing_trials, 0) AS gap,
           if(least(existing_trials, pilot_trials) >= 30,
              nullif(var_pop(hit::INT), 0) * (1 / existing_trials + 1 / pilot_trials), NULL)
               AS noise
    FROM (SELECT DISTINCT applied_date FROM compared) JOIN trials ON tried_on <= applied_date
    GROUP BY applied_date, metric_name
)
SELECT * EXCLUDE (noise),
       least(1, min(sqrt((noise + 0.02 ^ 2) / noise)
                    * exp(gap ^ 2 / (2 * (noise + 0.02 ^ 2)) - gap ^ 2 / (2 * noise)))
                OVER (PARTITION BY metric_name ORDER BY applied_date)) AS p_value,
       p_value < 0.05 AS significant
FROM looks
