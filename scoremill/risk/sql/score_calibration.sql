-- The min-max formula: a score's fit is the least, over runs' starts, of the greatest run mean.
WITH cells AS (
    SELECT scorecard_version, score, count(*) AS booked, count(*) FILTER (defaulted) AS defaults
    FROM {{application_outcomes}}
    WHERE activated AND score IS NOT NULL AND scorecard_version IN ('existing', 'pilot')
    GROUP BY ALL
), runs AS (
    SELECT b.*, a.score AS run_start, sum(b.defaults) OVER run / sum(b.booked) OVER run AS run_mean
    FROM cells a JOIN cells b ON a.scorecard_version = b.scorecard_version AND a.score <= b.score
    WINDOW run AS (PARTITION BY a.scorecard_version, a.score ORDER BY b.score)
), peaks AS (
    SELECT *, max(run_mean) OVER (PARTITION BY scorecard_version, run_start ORDER BY score DESC)
               AS peak
    FROM runs
)
SELECT scorecard_version, score, booked, defaults, min(peak) AS default_probability
FROM peaks
GROUP BY ALL
