SELECT 'ref_products' AS table_name, product_code AS code, product_name AS label,
       list_count([*COLUMNS(*)]::VARCHAR[]) - 1 AS filled_attributes
FROM (SELECT COLUMNS(*)::VARCHAR FROM ref_products)
UNION ALL
SELECT 'ref_channels', channel_code, channel_name, list_count([*COLUMNS(*)]) - 1
FROM (SELECT COLUMNS(*)::VARCHAR FROM ref_channels)
UNION ALL
SELECT 'ref_segments', segment_code, segment_name, list_count([*COLUMNS(*)]) - 1
FROM (SELECT COLUMNS(*)::VARCHAR FROM ref_segments)
UNION ALL
SELECT 'ref_scorecards', scorecard_version, scorecard_name, list_count([*COLUMNS(*)]) - 1
FROM (SELECT COLUMNS(*)::VARCHAR FROM ref_scorecards)
