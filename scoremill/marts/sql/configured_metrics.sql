WITH facts AS (
    SELECT *, struct_pack(run_date := _run_date, dimension_name, dimension_value) AS cohort
    FROM {{application_performance}} UNPIVOT INCLUDE NULLS (
        dimension_value FOR dimension_name IN (scorecard_version, product, channel, segment))
)
FROM {{cohort_kpis}}
UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS('^total_|^avg_|_pct$')))
