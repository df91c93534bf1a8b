WITH facts AS (
    SELECT *, struct_pack(run_date := _run_date, scorecard_version, product, channel, segment)
               AS cohort
    FROM {{application_performance}}
)
FROM {{cohort_kpis}}
