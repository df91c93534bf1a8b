WITH judged AS (
    SELECT row_id, record_id, _batch_id,
           to_timestamp(epoch_us(_ingested_at) // 3600000000 * 3600) AS window_start,
           bool_or(failed AND column_name = 'transaction_date') AS bad_date,
           bool_or(failed AND column_name = 'amount') AS bad_amount
    FROM {{judged_values}} WHERE table_name = 'transactions' GROUP BY ALL
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY window_start, _batch_id, record_id) > 1 AS repeated
    FROM judged
)
SELECT window_start, count(*) AS row_count, count(*) FILTER (bad_date) AS bad_dates,
       count(*) FILTER (bad_amount) AS bad_amounts,
       count(*) FILTER (bad_date OR bad_amount) AS failed_rows,
       count(*) FILTER (repeated) AS duplicate_rows,
       bool_or(bad_date OR bad_amount OR repeated) AS alert
FROM marked
GROUP BY ALL
