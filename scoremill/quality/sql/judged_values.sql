-- One row per staged row and value check of its table.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {{staged_rows}}),
cells AS (
    FROM numbered UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        scorecard_version, decision, bureau_score, activation_date, transaction_date,
        payment_date, amount, days_past_due, default_flag))
)
SELECT row_id, table_name, record_id, _run_date, _batch_id, _ingested_at, column_name, check_name,
       raw, as_integer, as_amount, as_date, as_number,
       CASE column_name
           WHEN 'scorecard_version' THEN raw IN ('existing', 'pilot')
           WHEN 'decision' THEN raw IN ('approved', 'declined')
           WHEN 'days_past_due' THEN as_number IN (0, 30, 60, 90)
           WHEN 'default_flag' THEN as_number IN (0, 1)
           WHEN 'bureau_score' THEN as_number BETWEEN 300 AND 850
           WHEN 'amount' THEN raw IS NULL OR as_number >= 0
           ELSE as_date IS NOT NULL
       END IS NOT true AS failed
FROM cells
JOIN {{default_checks}} USING (table_name, column_name)
LEFT JOIN {{text_readings}} USING (raw)
