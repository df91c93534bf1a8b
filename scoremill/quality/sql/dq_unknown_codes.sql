WITH known(column_name, listed) AS (
    SELECT 'product', product_code FROM ref_products
    UNION ALL SELECT 'channel', channel_code FROM ref_channels
    UNION ALL SELECT 'segment', segment_code FROM ref_segments
    UNION ALL SELECT 'scorecard_version', scorecard_version FROM ref_scorecards
), used AS (
    SELECT column_name, code AS value, count(*) AS row_count,
           min(_run_date) AS first_run_date, max(_run_date) AS last_run_date
    FROM {{clean_applications}}
    UNPIVOT (code FOR column_name IN (product, channel, segment, scorecard_version))
    GROUP BY ALL
)
SELECT used.*, if(count(listed) = 1, min(listed), NULL) AS probably_meant
FROM used
LEFT JOIN known
  ON known.column_name = used.column_name
 AND lower(trim(listed, ' ' || chr(9) || chr(160))) = lower(trim(value, ' ' || chr(9) || chr(160)))
GROUP BY ALL
HAVING count(*) FILTER (listed = value) = 0
