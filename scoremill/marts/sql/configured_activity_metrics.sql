WITH accounts AS {{report_group_accounts}},
measured AS (
    SELECT run_date, scorecard_version, product, channel, segment,
           'clean_transactions' AS source_table,
           ['max_purchase', 'median_purchase', 'purchase_days'] AS names,
           [max(amount)::DOUBLE, median(amount::DOUBLE), count(DISTINCT transaction_date)] AS found
    FROM accounts JOIN {{clean_transactions}} USING (account_id) GROUP BY 1, 2, 3, 4, 5
    UNION ALL
    SELECT run_date, scorecard_version, product, channel, segment, 'clean_payments',
           ['total_paid', 'reversed_payments'], [sum(amount)::DOUBLE, count(*) FILTER (amount < 0)]
    FROM accounts JOIN {{clean_payments}} USING (account_id) GROUP BY 1, 2, 3, 4, 5
    UNION ALL
    SELECT run_date, scorecard_version, product, channel, segment, 'clean_delinquency',
           ['worst_days_past_due', 'accounts_ever_defaulted'],
           [max(days_past_due)::DOUBLE, count(DISTINCT account_id) FILTER (default_flag = 1)]
    FROM accounts JOIN {{clean_delinquency}} USING (account_id) GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (names, found), unnest(names) AS metric_name, unnest(found) AS metric_value
FROM measured
