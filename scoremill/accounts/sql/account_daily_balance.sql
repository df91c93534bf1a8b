WITH movements(account_id, activity_date, bought, repaid) AS (
    SELECT account_id, transaction_date, amount, 0 FROM {{current_transactions}}
    UNION ALL SELECT account_id, payment_date, 0, amount FROM {{current_payments}}
), days AS (
    SELECT account_id, activity_date, sum(bought) AS bought, sum(repaid) AS repaid
    FROM movements WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT account_id, d.activity_date,
       d.bought::DECIMAL(28, 2) AS spend, d.repaid::DECIMAL(28, 2) AS paid,
       sum(e.bought - e.repaid)::DECIMAL(28, 2) AS balance,
       (sum(e.bought) FILTER (d.activity_date - e.activity_date <= 30))::DECIMAL(28, 2)
           AS spend_30d,
       (sum(e.repaid) FILTER (d.activity_date - e.activity_date <= 30))::DECIMAL(28, 2) AS paid_30d
FROM days d JOIN days e USING (account_id)
WHERE e.activity_date <= d.activity_date
GROUP BY ALL
