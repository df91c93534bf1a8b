WITH monthly AS (
    SELECT date_trunc('month', applied_date)::DATE AS applied_month, scorecard_version, segment,
           count(*) AS applications, count(*) FILTER (approved) / count(*) AS approval_rate,
           count(*) FILTER (defaulted) / count(*) AS default_rate
    FROM {{application_outcomes}} GROUP BY ALL
)
SELECT monthly.*, ref_scorecards.target_approval_rate AS scorecard_target,
       ref_segments.target_approval_rate AS segment_target, expected_default_rate,
       approval_rate >= scorecard_target AS meets_scorecard_target,
       approval_rate >= segment_target AS meets_segment_target,
       default_rate <= expected_default_rate AS within_expected_default
FROM monthly
LEFT JOIN ref_scorecards USING (scorecard_version)
LEFT JOIN ref_segments ON segment_code = segment
