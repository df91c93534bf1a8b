WITH deliveries AS (
    FROM stg_applications
    WHERE application_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY application_id, _run_date, _ingested_at, _batch_id
        ORDER BY scorecard_version DESC, decision DESC, bureau_score DESC, product DESC,
                 channel DESC, segment DESC)
)
SELECT application_id, _run_date, _ingested_at, _batch_id, field_name,
       lag(new_value) OVER arrival AS old_value, new_value
FROM deliveries UNPIVOT INCLUDE NULLS (
    new_value FOR field_name
        IN (scorecard_version, decision, bureau_score, product, channel, segment))
WINDOW arrival AS (
    PARTITION BY application_id, field_name ORDER BY _run_date, _ingested_at, _batch_id)
QUALIFY row_number() OVER arrival > 1 AND old_value IS DISTINCT FROM new_value
