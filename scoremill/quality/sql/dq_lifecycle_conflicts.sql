WITH accounts AS {{current_accounts}}
SELECT account_id, 'not_approved' AS conflict, application_id, 1::BIGINT AS evidence
FROM {{booked_accounts}} WHERE NOT approved
UNION ALL
SELECT account_id, 'shared_application', application_id,
       count(application_id) OVER (PARTITION BY application_id) - 1 AS siblings
FROM accounts QUALIFY siblings > 0
UNION ALL
SELECT account_id, 'relinked', accounts.application_id, count(DISTINCT c.application_id) AS named
FROM accounts JOIN {{clean_accounts}} c USING (account_id) GROUP BY ALL HAVING named > 1
UNION ALL
SELECT account_id, 'early_spend', application_id, count(*)
FROM accounts JOIN {{current_transactions}} USING (account_id)
WHERE transaction_date < activation_date GROUP BY ALL
