SELECT application_id, scorecard_version, decision, bureau_score, product, channel, segment,
       _run_date, _source_file, _ingested_at, _batch_id, promo_code, review_note
FROM (
    FROM stg_applications
    UNION ALL BY NAME
    FROM {{archived_records}} WHERE _source_file = 'applications.csv'
)
