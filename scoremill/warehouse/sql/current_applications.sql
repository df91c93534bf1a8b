SELECT application_id, scorecard_version, product, channel, segment,
       min(_run_date) OVER (PARTITION BY application_id) AS applied_date,
       CASE WHEN bureau_score BETWEEN 300 AND 850 THEN bureau_score END AS score,
       decision IS NOT DISTINCT FROM 'approved' AS approved
FROM {{clean_applications}}
WHERE application_id IS NOT NULL
QUALIFY _run_date = max(_run_date) OVER (PARTITION BY application_id)
