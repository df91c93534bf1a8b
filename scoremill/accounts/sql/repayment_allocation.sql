WITH purchases AS (
    SELECT transaction_id, account_id, transaction_date, amount,
           sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
               AS owed
    FROM {{current_transactions}}
    WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0
), payments AS (
    SELECT DISTINCT account_id, payment_date,
           sum(amount) OVER (PARTITION BY account_id ORDER BY payment_date) AS paid
    FROM {{current_payments}}
    WHERE payment_date IS NOT NULL AND amount > 0
)
SELECT transaction_id, account_id, transaction_date, amount,
       min(greatest(payment_date, transaction_date)) FILTER (paid >= owed) AS settled_date,
       least(amount, greatest(owed - ifnull(max(paid), 0), 0))::DECIMAL(18, 2) AS unpaid_amount
FROM purchases LEFT JOIN payments USING (account_id)
GROUP BY transaction_id, account_id, transaction_date, amount, owed
