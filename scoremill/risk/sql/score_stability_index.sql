WITH banded AS (
    SELECT scorecard_version, date_trunc('week', applied_date)::DATE AS week_start,
           if(score IS NULL, 11, least((score - 300) // 50, 10)) AS band,
           applied_date < min(applied_date) OVER () + 28 AS early
    FROM {{current_applications}}
), grid AS (
    SELECT scorecard_version, week_start, unnest(range(12)) AS band FROM banded GROUP BY 1, 2
), counts AS (
    SELECT g.*,
           count(*) FILTER (a.week_start = g.week_start) AS applications,
           count(*) FILTER (early) AS baseline_applications,
           (count(*) FILTER (a.week_start = g.week_start AND a.band = g.band) + 0.5)
               / (applications + 6) AS w,
           (count(*) FILTER (early AND a.band = g.band) + 0.5) / (baseline_applications + 6) AS b
    FROM grid g JOIN banded a ON a.scorecard_version IS NOT DISTINCT FROM g.scorecard_version
    GROUP BY 1, 2, 3
)
SELECT scorecard_version, week_start, applications, baseline_applications,
       sum((w - b) * ln(w / b)) FILTER (baseline_applications > 0) AS psi
FROM counts
GROUP BY ALL
