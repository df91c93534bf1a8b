WITH spenders AS (
    SELECT scorecard_version, product, account_id,
           count(amount) AS purchases, sum(amount)::DECIMAL(28, 2) AS spend
    FROM {{booked_accounts}} JOIN {{current_transactions}} USING (account_id)
    GROUP BY ALL HAVING spend > 0
)
SELECT scorecard_version, product,
       row_number() OVER (PARTITION BY scorecard_version, product ORDER BY spend DESC, account_id)
           AS spend_rank,
       account_id, purchases, spend,
       spend / sum(spend) OVER (PARTITION BY scorecard_version, product) AS spend_share
FROM spenders
QUALIFY spend_rank <= 10
