SELECT application_id, opened._run_date, count(payment_id) AS pmt_count_30d,
       ifnull(sum(amount), 0)::DECIMAL(28, 2) AS pmt_amount_30d,
       pmt_amount_30d / greatest(count(amount), 1) AS avg_pmt_amount
FROM {{clean_accounts}} opened LEFT JOIN {{clean_payments}} USING (account_id)
WHERE application_id IS NOT NULL
GROUP BY 1, 2
