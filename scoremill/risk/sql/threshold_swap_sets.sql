WITH judged AS (
    SELECT o.*, score >= own.approval_threshold AS passes_own,
           score >= e.approval_threshold AS passes_existing,
           score >= p.approval_threshold AS passes_pilot
    FROM {{application_outcomes}} o
    LEFT JOIN ref_scorecards own ON own.scorecard_version = o.scorecard_version
    LEFT JOIN ref_scorecards e ON e.scorecard_version = 'existing'
    LEFT JOIN ref_scorecards p ON p.scorecard_version = 'pilot'
)
SELECT scorecard_version,
       ifnull(['neither', 'existing_only', 'pilot_only', 'both']
                  [1 + passes_existing::INT + 2 * passes_pilot::INT], 'unknown') AS swap_set,
       count(*) AS applications, count(*) FILTER (j.approved) AS approved,
       count(*) FILTER (j.activated) AS activated, count(*) FILTER (defaulted) AS defaults,
       count(*) FILTER (j.approved AND NOT passes_own) AS low_overrides,
       count(*) FILTER (NOT j.approved AND passes_own) AS high_overrides
FROM judged j
GROUP BY ALL
