WITH editions AS (
    SELECT 'reported' AS edition, * FROM {{scorecard_backfill}}
    UNION ALL SELECT 'restated', * FROM {{scorecard_comparison}}
)
SELECT run_date, scorecard_version, product, channel, segment, metric_name,
       max(metric_value) FILTER (edition = 'reported') AS reported_value,
       max(metric_value) FILTER (edition = 'restated') AS restated_value
FROM editions
UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS('^total_|^avg_|_pct$')))
GROUP BY ALL
HAVING reported_value IS DISTINCT FROM restated_value
