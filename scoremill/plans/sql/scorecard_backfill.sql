WITH opened AS {{clean_accounts}},
movements AS (
    SELECT account_id, _run_date AS seen_on, amount AS bought, 0 AS paid FROM {{clean_transactions}}
    UNION ALL SELECT account_id, _run_date, 0, amount FROM {{clean_payments}}
),
money AS (
    SELECT application_id, _run_date, sum(bought) AS bought, sum(paid) AS paid
    FROM opened JOIN movements USING (account_id) WHERE seen_on <= _run_date GROUP BY ALL
),
snapshots AS (
    SELECT application_id, opened._run_date, default_flag AS flag
    FROM opened LEFT JOIN {{clean_delinquency}} s
      ON s.account_id = opened.account_id AND s._run_date <= opened._run_date
),
facts AS (
    SELECT struct_pack(run_date := _run_date, scorecard_version, product, channel, segment)
               AS cohort,
           decision, bureau_score, (account_id IS NOT NULL)::INT AS activated_flag,
           if(decision = 'approved', activated_flag, 0) AS activation_success,
           ifnull(flag, 0) AS default_flag,
           ifnull(bought, 0) AS txn_amount_30d, ifnull(paid, 0) AS pmt_amount_30d
    FROM {{clean_applications}}
    LEFT JOIN opened USING (application_id, _run_date)
    LEFT JOIN money USING (application_id, _run_date)
    LEFT JOIN snapshots USING (application_id, _run_date)
)
FROM {{cohort_kpis}}
