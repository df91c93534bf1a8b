WITH trials AS (
    SELECT *, unnest(generate_series(300, 850, 5)) AS cutoff
    FROM {{application_outcomes}} WHERE score IS NOT NULL
)
SELECT scorecard_version, cutoff, count(*) FILTER (score >= cutoff) AS passing,
       avg((score >= cutoff)::INT) AS pass_rate,
       count(*) FILTER (score >= cutoff AND t.activated) AS activated,
       count(*) FILTER (score >= cutoff AND defaulted) AS defaults,
       avg(defaulted::INT) FILTER (score >= cutoff AND t.activated) AS bad_rate,
       count(*) FILTER (score < cutoff AND defaulted) AS defaults_avoided
FROM trials t
GROUP BY ALL
