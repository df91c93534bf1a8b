SELECT run_date, scorecard_version, product, channel, segment,
       count(DISTINCT (account_id, date_trunc('month', transaction_date))) AS account_months,
       count(*) AS transaction_count,
       (20 * transaction_count + account_months) // (2 * account_months) / 10
           AS avg_transaction_frequency
FROM {{report_group_accounts}} JOIN {{clean_transactions}} USING (account_id)
WHERE transaction_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
