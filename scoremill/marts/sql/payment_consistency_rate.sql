WITH payments AS (
    FROM stg_payments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY payment_id, _run_date
        ORDER BY _ingested_at DESC, _batch_id DESC, account_id DESC, payment_date DESC, amount DESC,
                 payment_status DESC)
)
SELECT run_date, scorecard_version, product, channel, segment, count(*) AS payment_count,
       count(*) FILTER (payment_status = 'on_time') AS on_time_count,
       (20000 * on_time_count + payment_count) // (2 * payment_count) / 100
           AS payment_consistency_rate
FROM {{report_group_accounts}} JOIN payments USING (account_id)
GROUP BY 1, 2, 3, 4, 5
