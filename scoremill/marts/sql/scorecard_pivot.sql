WITH facts AS (
    SELECT *, struct_pack(
        scorecard_version, rolled_up,
        product := if(rolled_up & 4 = 0, product, NULL),
        channel := if(rolled_up & 2 = 0, channel, NULL),
        segment := if(rolled_up & 1 = 0, segment, NULL)) AS cohort
    FROM (SELECT *, unnest(range(8)) AS rolled_up FROM {{application_performance}})
    WHERE scorecard_version IN ('existing', 'pilot')
)
SELECT rolled_up, product, channel, segment,
       max(if(scorecard_version = 'existing', total_applications, 0))
           AS existing_total_applications,
       max(if(scorecard_version = 'existing', COLUMNS('^(avg_.*|.*_pct)$'), NULL)) AS "existing_\1",
       max(if(scorecard_version = 'pilot', total_applications, 0)) AS pilot_total_applications,
       max(if(scorecard_version = 'pilot', COLUMNS('^(avg_.*|.*_pct)$'), NULL)) AS "pilot_\1"
FROM {{cohort_kpis}}
GROUP BY ALL
