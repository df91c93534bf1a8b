-- The seven KPIs per value of the struct column cohort, over a relation named facts.
-- Rounding is done in whole numbers: n / d to the nearest is (2n + d) // 2d, mirrored below zero.
WITH quotients AS (
    SELECT cohort, count(*) AS total_applications, [
        [10000 * count(*) FILTER (decision = 'approved'), count(*)],
        [10000 * sum(activation_success), count(*) FILTER (decision = 'approved')],
        [10 * sum(bureau_score), count(bureau_score)],
        [10000 * sum(default_flag), count(*)],
        [sum((txn_amount_30d * 100)::HUGEINT * activated_flag), sum(activated_flag)],
        [sum((pmt_amount_30d * 100)::HUGEINT * activated_flag), sum(activated_flag)]
    ] AS parts
    FROM facts
    GROUP BY cohort
), rounded AS (
    SELECT *, [(2 * q[1] + sign(q[1]) * q[2]) // nullif(2 * q[2], 0) FOR q IN parts] AS units
    FROM quotients
)
SELECT unnest(cohort), total_applications,
       units[1] / 100 AS approval_rate_pct, units[2] / 100 AS activation_rate_pct,
       units[3] / 10 AS avg_credit_score, units[4] / 100 AS default_rate_pct,
       units[5] / 100 AS avg_spend_amount_30d, units[6] / 100 AS avg_payment_amount_30d
FROM rounded
