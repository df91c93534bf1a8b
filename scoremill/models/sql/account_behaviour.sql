WITH repaid AS (
    SELECT account_id, sum(amount) AS total FROM {{current_payments}} WHERE amount > 0 GROUP BY ALL
)
SELECT account_id, count(*) AS purchases, avg(amount) AS avg_purchase,
       ifnull(total, 0)::DECIMAL(28, 2) AS paid
FROM {{current_transactions}} LEFT JOIN repaid USING (account_id)
WHERE account_id IS NOT NULL AND amount > 0
GROUP BY ALL
