WITH trials AS (
    SELECT unnest(['approval', 'default']) AS metric_name, unnest([approved, defaulted]) AS hit,
           scorecard_version = 'pilot' AS is_pilot, product, channel, segment,
           if(o.score = 850, 800, o.score // 50 * 50)::VARCHAR AS score
    FROM {{application_outcomes}} o WHERE scorecard_version IN ('existing', 'pilot')
), cells AS (
    SELECT metric_name, characteristic, bin,
           count(*) FILTER (NOT is_pilot) AS existing_applications,
           avg(hit::INT) FILTER (NOT is_pilot) AS existing_rate,
           count(*) FILTER (is_pilot) AS pilot_applications,
           avg(hit::INT) FILTER (is_pilot) AS pilot_rate
    FROM trials UNPIVOT INCLUDE NULLS (bin FOR characteristic IN (product, channel, segment, score))
    GROUP BY ALL
), shares AS (
    SELECT *, existing_applications / nullif(sum(existing_applications) OVER everyone, 0) AS e,
              pilot_applications / nullif(sum(pilot_applications) OVER everyone, 0) AS p
    FROM cells WINDOW everyone AS (PARTITION BY metric_name, characteristic)
)
SELECT * EXCLUDE (e, p), (p - e) * list_avg([existing_rate, pilot_rate]) AS mix_effect,
       ifnull(pilot_rate - existing_rate, 0) * (p + e) / 2 AS rate_effect
FROM shares
