WITH readings AS {{text_readings}}
SELECT account_id, overdue.as_integer AS days_past_due, flag.as_integer AS default_flag,
       _run_date, _ingested_at
FROM stg_delinquency s
LEFT JOIN readings overdue ON overdue.raw = s.days_past_due
LEFT JOIN readings flag ON flag.raw = s.default_flag
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id, _run_date
    ORDER BY _ingested_at DESC, _batch_id DESC, s.days_past_due DESC, s.default_flag DESC)
