WITH staged AS {{staged_rows}},
days AS (
    SELECT unnest(generate_series(min(_run_date), max(_run_date), INTERVAL 1 DAY))::DATE
               AS _run_date
    FROM staged
),
calendar AS (
    SELECT *, unnest(['applications', 'accounts', 'transactions', 'payments', 'delinquency'])
              AS table_name
    FROM days
),
volumes AS (
    SELECT table_name, _run_date AS run_date, count(_batch_id) AS staged_rows
    FROM calendar LEFT JOIN staged USING (table_name, _run_date) GROUP BY ALL
)
SELECT *, if(count(*) OVER fortnight = 14, median(staged_rows) OVER fortnight, NULL) AS baseline,
       CASE WHEN staged_rows = 0 THEN 'missing'
            WHEN baseline IS NULL THEN 'unknown'
            WHEN staged_rows > 2 * baseline THEN 'high'
            WHEN 2 * staged_rows < baseline THEN 'low'
            ELSE 'normal' END AS verdict
FROM volumes
WINDOW fortnight AS (
    PARTITION BY table_name ORDER BY run_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
