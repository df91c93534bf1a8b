SELECT transaction_id, t.account_id, transaction_date, amount,
       s._run_date AS snapshot_date, days_past_due, default_flag
FROM {{current_transactions}} t
JOIN {{clean_delinquency}} s ON s.account_id = t.account_id AND s._run_date <= transaction_date
QUALIFY s._run_date = max(s._run_date) OVER (PARTITION BY transaction_id)
    AND (days_past_due >= 30 OR default_flag = 1)
