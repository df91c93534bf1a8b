WITH requests(fact_table, run_date, wanted) AS (
    SELECT 'fact_first', min(_run_date), NULL FROM stg_applications
    UNION ALL SELECT 'fact_latest', max(_run_date), 'pilot' FROM stg_applications
), sizes AS (
    SELECT fact_table, run_date, wanted, count(*) AS saved_rows,
           count(*) FILTER (wanted IS NULL OR scorecard_version = wanted) AS enriched_rows
    FROM requests JOIN {{application_performance}} ON _run_date = run_date
    GROUP BY ALL
), reports AS (
    SELECT 'comparison' AS report, * FROM {{scorecard_comparison}}
    UNION ALL
    SELECT 'version', run_date, scorecard_version, NULL, NULL, NULL,
           * EXCLUDE (run_date, scorecard_version)
    FROM {{scorecard_version_metrics}}
)
SELECT fact_table, reports.*, saved_rows, enriched_rows
FROM reports JOIN sizes USING (run_date)
WHERE wanted IS NULL OR scorecard_version = wanted
