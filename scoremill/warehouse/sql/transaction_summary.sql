SELECT application_id, opened._run_date, count(transaction_id) AS txn_count_30d,
       ifnull(sum(amount), 0)::DECIMAL(28, 2) AS txn_amount_30d,
       txn_amount_30d / greatest(count(amount), 1) AS avg_txn_amount
FROM {{clean_accounts}} opened LEFT JOIN {{clean_transactions}} USING (account_id)
WHERE application_id IS NOT NULL
GROUP BY 1, 2
