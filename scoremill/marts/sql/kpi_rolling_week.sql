WITH fact AS {{application_performance}},
days AS (
    SELECT unnest(generate_series(min(_run_date), max(_run_date), INTERVAL 1 DAY))::DATE
               AS window_end
    FROM fact
),
calendar AS (SELECT unnest(['existing', 'pilot']) AS scorecard_version, window_end FROM days),
facts AS (
    SELECT *, struct_pack(scorecard_version, window_end) AS cohort
    FROM fact JOIN days ON _run_date BETWEEN window_end - 6 AND window_end
)
SELECT * REPLACE (ifnull(total_applications, 0) AS total_applications)
FROM calendar LEFT JOIN {{cohort_kpis}} USING (scorecard_version, window_end)
