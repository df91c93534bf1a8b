WITH activity(table_name, record_id, account_id, event_date, amount) AS (
    SELECT 'transactions', transaction_id, account_id, transaction_date, amount
    FROM {{current_transactions}}
    UNION ALL
    SELECT 'payments', payment_id, account_id, payment_date, amount FROM {{current_payments}}
)
SELECT table_name, account_id, event_date, amount, count(*) AS records,
       min(record_id) AS least_id, max(record_id) AS greatest_id,
       (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM activity
WHERE account_id IS NOT NULL AND event_date IS NOT NULL AND amount > 0
GROUP BY table_name, account_id, event_date, amount
HAVING records > 1
