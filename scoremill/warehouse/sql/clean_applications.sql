SELECT application_id, scorecard_version, decision, score.as_integer AS bureau_score,
       product, channel, segment, _run_date, _ingested_at
FROM stg_applications s
LEFT JOIN {{text_readings}} score ON score.raw = s.bureau_score
QUALIFY 1 = row_number() OVER (
    PARTITION BY application_id, _run_date
    ORDER BY _ingested_at DESC, _batch_id DESC, scorecard_version DESC, decision DESC,
             s.bureau_score DESC, product DESC, channel DESC, segment DESC)
