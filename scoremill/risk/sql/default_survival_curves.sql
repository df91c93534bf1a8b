WITH lives AS (
    SELECT scorecard_version, days_to_default IS NOT NULL AS defaulted,
           greatest(0, ifnull(days_to_default, days_observed)) AS age_days
    FROM {{account_lives}} WHERE days_observed >= 0
), steps AS (
    SELECT a.scorecard_version, a.age_days,
           count(*) FILTER (b.age_days = a.age_days AND defaulted) AS defaults,
           count(*) FILTER (b.age_days = a.age_days AND NOT defaulted) AS censored,
           count(*) AS at_risk
    FROM (SELECT DISTINCT scorecard_version, age_days FROM lives) a
    JOIN lives b
      ON b.scorecard_version IS NOT DISTINCT FROM a.scorecard_version AND b.age_days >= a.age_days
    GROUP BY 1, 2
)
SELECT *, product((at_risk - defaults) / at_risk) OVER life AS survival,
       survival * sqrt(sum(defaults / at_risk / greatest(at_risk - defaults, 1)) OVER life)
           AS std_error
FROM steps
WINDOW life AS (PARTITION BY scorecard_version ORDER BY age_days)
