WITH judged AS (
    SELECT scorecard_version, segment, channel, approved::INT AS approval, avg(approved::INT) OVER (
        PARTITION BY scorecard_version, if(score = 850, 16, score // 50)) AS band_rate
    FROM {{current_applications}} WHERE scorecard_version IN ('existing', 'pilot')
), rates AS (
    SELECT scorecard_version, characteristic, bin, count(*) AS applications,
           sum(approval) / count(*) AS approval_rate, avg(band_rate) AS expected_rate,
           count(*) / sum(count(*)) OVER (PARTITION BY scorecard_version, characteristic) AS share
    FROM judged UNPIVOT INCLUDE NULLS (bin FOR characteristic IN (segment, channel))
    GROUP BY 1, 2, 3
)
SELECT *, approval_rate / nullif(max(approval_rate) FILTER (applications >= 30 AND share >= 0.05)
              OVER (PARTITION BY scorecard_version, characteristic), 0) AS impact_ratio,
       (applications >= 30 AND impact_ratio < 0.8) IS true AS flagged
FROM rates
