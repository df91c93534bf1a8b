WITH banded AS (
    SELECT *, if(score IS NULL, 0,
                 1 + 10 * (rank() OVER (ORDER BY score NULLS LAST) - 1) // count(score) OVER ())
                     AS decile
    FROM {{application_outcomes}}
)
SELECT scorecard_version, decile, min(score) AS min_score, max(score) AS max_score,
       count(*) AS applications, count(*) FILTER (b.approved) AS approved,
       count(*) FILTER (b.activated) AS activated, count(*) FILTER (defaulted) AS defaults,
       avg(b.approved::INT) AS approval_rate, avg(defaulted::INT) FILTER (b.activated) AS bad_rate
FROM banded b
GROUP BY ALL
