WITH ranked AS (
    SELECT _batch_id AS batch_id, table_name, row_number() OVER (
        PARTITION BY table_name, record_id, _run_date ORDER BY _ingested_at DESC, _batch_id DESC
    ) AS place
    FROM {{staged_rows}}
)
SELECT batch_id, if(started_at IS NULL, 'unrecorded', runs.status) AS status,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
       count(DISTINCT table_name) AS tables_loaded, count(place) AS staged_rows,
       count(*) FILTER (place = 1) AS surviving_rows
FROM {{run_ledger}} runs FULL JOIN ranked USING (batch_id)
GROUP BY ALL
