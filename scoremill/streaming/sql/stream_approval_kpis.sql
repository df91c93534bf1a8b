SELECT _run_date, a.scorecard_version, count(*) AS applications,
       (20000 * count(*) FILTER (decision = 'approved') + count(*)) // (2 * count(*)) / 100
           AS approval_rate_pct,
       (20 * sum(bureau_score) + sign(sum(bureau_score)) * count(bureau_score))
           // nullif(2 * count(bureau_score), 0) / 10 AS avg_credit_score,
       target_approval_rate
FROM {{clean_applications}} a LEFT JOIN ref_scorecards USING (scorecard_version)
GROUP BY ALL
