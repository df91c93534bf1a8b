SELECT account_id, date_trunc('week', transaction_date)::DATE AS week_start,
       count(*) AS purchases, sum(amount)::DECIMAL(28, 2) AS spend
FROM {{current_transactions}}
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
