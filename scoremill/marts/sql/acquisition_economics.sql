WITH movements AS (
    SELECT account_id, amount AS bought, amount AS owed FROM {{current_transactions}}
    UNION ALL SELECT account_id, 0, -amount FROM {{current_payments}}
), money AS (
    SELECT application_id, sum(bought) AS bought, sum(owed) AS owed
    FROM movements JOIN {{current_accounts}} USING (account_id) GROUP BY ALL
), totals AS (
    SELECT scorecard_version, product, channel, count(*) AS customers,
           sum(accounts)::BIGINT AS accounts, ifnull(sum(bought), 0)::DECIMAL(28, 2) AS spend,
           sum(if(defaulted AND owed > 0, owed, 0))::DECIMAL(28, 2) AS defaulted_balance
    FROM {{application_outcomes}} LEFT JOIN money USING (application_id)
    WHERE activated GROUP BY ALL
)
SELECT totals.*, customers * cost_per_acquisition AS acquisition_cost,
       accounts * annual_fee AS annual_fees, spend * rewards_rate / 100 AS rewards_cost
FROM totals
LEFT JOIN ref_products ON product_code = product
LEFT JOIN ref_channels ON channel_code = channel
