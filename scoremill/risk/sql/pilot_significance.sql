WITH trials AS (
    SELECT product, channel, segment, scorecard_version = 'pilot' AS is_pilot,
           unnest(['approval', 'activation', 'default']) AS metric_name,
           unnest([approved, if(approved, activated, NULL), defaulted]) AS hit
    FROM {{application_outcomes}} WHERE scorecard_version IN ('existing', 'pilot')
)
SELECT product, channel, segment, metric_name,
       count(hit) FILTER (NOT is_pilot) AS existing_trials,
       count(*) FILTER (hit AND NOT is_pilot) AS existing_hits,
       count(hit) FILTER (is_pilot) AS pilot_trials,
       count(*) FILTER (hit AND is_pilot) AS pilot_hits,
       pilot_hits / nullif(pilot_trials, 0) - existing_hits / nullif(existing_trials, 0) AS gap,
       gap / nullif(sqrt(avg(hit::INT) * (1 - avg(hit::INT))
                         * (1 / nullif(existing_trials, 0) + 1 / nullif(pilot_trials, 0))), 0)
                             AS z_score,
       ifnull(abs(z_score) > 1.96, false) AS significant
FROM trials
GROUP BY 1, 2, 3, 4
