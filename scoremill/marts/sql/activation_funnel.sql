WITH accounts AS {{current_accounts}},
bought AS (
    SELECT application_id, min(transaction_date) AS first_purchase
    FROM accounts JOIN {{current_transactions}} USING (account_id) WHERE amount > 0 GROUP BY ALL
),
paid AS (
    SELECT application_id, min(payment_date - first_purchase) AS days_to_repay
    FROM accounts JOIN bought USING (application_id) JOIN {{current_payments}} USING (account_id)
    WHERE amount > 0 AND payment_date >= first_purchase GROUP BY ALL
)
SELECT scorecard_version, channel, count(*) AS applications,
       count(*) FILTER (o.approved) AS approved,
       count(*) FILTER (o.approved AND o.activated) AS activated,
       count(first_purchase) FILTER (o.approved) AS spent,
       count(days_to_repay) FILTER (o.approved) AS repaid,
       median(days_to_repay) FILTER (o.approved) AS median_days_to_repay
FROM {{application_outcomes}} o
LEFT JOIN bought USING (application_id)
LEFT JOIN paid USING (application_id)
GROUP BY ALL
