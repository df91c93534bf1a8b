WITH ranked AS (
    SELECT *,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
           count(*) FILTER (defaulted) OVER upwards
               / nullif(count(*) FILTER (defaulted) OVER whole, 0)
           - count(*) FILTER (NOT defaulted) OVER upwards
               / nullif(count(*) FILTER (NOT defaulted) OVER whole, 0) AS gap
    FROM {{application_outcomes}}
    WHERE activated AND score IS NOT NULL
    WINDOW whole AS (PARTITION BY scorecard_version, product),
           upwards AS (PARTITION BY scorecard_version, product ORDER BY score)
)
SELECT scorecard_version, product,
       count(*) FILTER (NOT defaulted) AS goods, count(*) FILTER (defaulted) AS bads,
       (sum(mid_rank) FILTER (NOT defaulted) - goods * (goods + 1) / 2) / nullif(goods * bads, 0)
           AS auc,
       2 * auc - 1 AS gini, max(abs(gap)) AS ks
FROM ranked
GROUP BY 1, 2
