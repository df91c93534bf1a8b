SELECT account_id, application_id, activated.as_date AS activation_date, _run_date, _ingested_at
FROM stg_accounts s
LEFT JOIN {{text_readings}} activated ON activated.raw = s.activation_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id, _run_date
    ORDER BY _ingested_at DESC, _batch_id DESC, application_id DESC, s.activation_date DESC)
