WITH readings AS {{text_readings}}
SELECT payment_id, account_id, dated.as_date AS payment_date, priced.as_amount AS amount,
       _run_date, _ingested_at
FROM stg_payments s
LEFT JOIN readings dated ON dated.raw = s.payment_date
LEFT JOIN readings priced ON priced.raw = s.amount
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id, _run_date
    ORDER BY _ingested_at DESC, _batch_id DESC, account_id DESC, s.payment_date DESC, s.amount DESC)
