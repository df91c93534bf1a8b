-- The clean tables and the fact in one, without load times and floating-point columns.
SELECT table_name, _run_date, row_key || content AS content FROM {{clean_rows}}
UNION ALL
SELECT 'application_performance', _run_date,
       [application_id, scorecard_version, decision, product, channel, segment, account_id,
        (bureau_score, activation_date, txn_count_30d, txn_amount_30d, pmt_count_30d,
         pmt_amount_30d, days_past_due, default_flag)::VARCHAR]
FROM {{application_performance}}
