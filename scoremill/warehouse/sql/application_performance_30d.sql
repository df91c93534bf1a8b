WITH opened AS (FROM {{clean_accounts}} WHERE account_id IS NOT NULL),
first_opened AS (
    FROM opened
    QUALIFY 1 = row_number() OVER (
        PARTITION BY application_id, _run_date ORDER BY activation_date NULLS LAST, account_id)
),
bought AS (
    SELECT application_id, opened._run_date, count(transaction_id) AS txn_count_30d,
           sum(amount)::DECIMAL(28, 2) AS txn_amount_30d, avg(amount) AS avg_txn_amount
    FROM opened JOIN {{clean_transactions}} USING (account_id)
    WHERE opened._run_date - transaction_date BETWEEN 0 AND 30
    GROUP BY ALL
),
paid AS (
    SELECT application_id, opened._run_date, count(payment_id) AS pmt_count_30d,
           sum(amount)::DECIMAL(28, 2) AS pmt_amount_30d, avg(amount) AS avg_pmt_amount
    FROM opened JOIN {{clean_payments}} USING (account_id)
    WHERE opened._run_date - payment_date BETWEEN 0 AND 30
    GROUP BY ALL
),
last_snapshots AS (
    FROM {{clean_delinquency}} QUALIFY _run_date = max(_run_date) OVER (PARTITION BY account_id)
),
worst AS (
    SELECT application_id, opened._run_date,
           max(days_past_due) AS days_past_due, max(default_flag) AS default_flag
    FROM opened JOIN last_snapshots USING (account_id)
    GROUP BY ALL
),
joined AS (
    FROM {{clean_applications}}
    LEFT JOIN first_opened USING (application_id, _run_date)
    LEFT JOIN bought USING (application_id, _run_date)
    LEFT JOIN paid USING (application_id, _run_date)
    LEFT JOIN worst USING (application_id, _run_date)
)
FROM {{fact_columns}}
