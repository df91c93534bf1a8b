SELECT f.*, product_name, annual_fee, interest_rate, credit_limit_min, credit_limit_max,
       rewards_rate, channel_name, cost_per_acquisition,
       conversion_rate AS channel_conversion_rate, segment_name, risk_profile,
       ref_segments.target_approval_rate AS segment_target_approval_rate,
       scorecard_name, model_type, approval_threshold, expected_default_rate
FROM {{application_performance}} f
LEFT JOIN ref_products ON product_code = product
LEFT JOIN ref_channels ON channel_code = channel
LEFT JOIN ref_segments ON segment_code = segment
LEFT JOIN ref_scorecards USING (scorecard_version)
