-- The rows that the early-warning model scores, without its probability.
WITH states AS (
    SELECT *, lead(state) OVER later = 'default' AS defaults_next,
           lead(is_last) OVER later AS is_next_to_last
    FROM {{month_end_states}}
    WINDOW later AS (PARTITION BY account_id ORDER BY state_month)
), records(kind, record_id, account_id, amount, _run_date) AS (
    SELECT 'spend', transaction_id, account_id, amount, _run_date FROM {{clean_transactions}}
    UNION ALL SELECT 'paid', payment_id, account_id, amount, _run_date FROM {{clean_payments}}
), known AS (
    FROM records
    JOIN (SELECT DISTINCT state_month FROM states) ON _run_date <= last_day(state_month)
    WHERE record_id IS NOT NULL
    QUALIFY _run_date = max(_run_date) OVER (PARTITION BY kind, record_id, state_month)
)
SELECT account_id, state_month AS score_month,
       CASE WHEN is_last THEN 'live' WHEN is_next_to_last THEN 'test' ELSE 'train' END AS split,
       state, ifnull(sum(amount) FILTER (kind = 'spend'), 0)::DECIMAL(28, 2) AS known_spend,
       ifnull(sum(amount) FILTER (kind = 'paid'), 0)::DECIMAL(28, 2) AS known_paid, defaults_next
FROM states LEFT JOIN known USING (account_id, state_month)
WHERE state <> 'default'
GROUP BY ALL
