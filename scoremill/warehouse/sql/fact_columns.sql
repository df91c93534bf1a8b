-- The fact's 21 columns, from a relation named joined in which missing measures are still null.
WITH filled AS (
    SELECT application_id, scorecard_version, decision, bureau_score, product, channel, segment,
           account_id, activation_date, (account_id IS NOT NULL)::BIGINT AS activated_flag,
           ifnull(COLUMNS('txn_|pmt_|days_past_due|default_flag'), 0), _run_date
    FROM joined
)
SELECT * EXCLUDE (_run_date),
       if(least(txn_amount_30d, pmt_amount_30d) > 0,
          (pmt_amount_30d * 200000 + txn_amount_30d * 100)::HUGEINT
              // (txn_amount_30d * 200)::HUGEINT / 1000,
          0) AS payment_ratio,
       if(decision = 'approved', activated_flag, 0) AS activation_success,
       _run_date
FROM filled
