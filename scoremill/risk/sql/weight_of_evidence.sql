WITH booked AS (
    SELECT defaulted, product, channel, segment,
           if(o.score = 850, 800, o.score // 50 * 50)::VARCHAR AS score
    FROM {{application_outcomes}} o WHERE activated
), bins AS (
    SELECT characteristic, bin,
           count(*) FILTER (NOT defaulted) AS goods, count(*) FILTER (defaulted) AS bads
    FROM booked UNPIVOT INCLUDE NULLS (bin FOR characteristic IN (product, channel, segment, score))
    GROUP BY ALL
), shares AS (
    SELECT *, (goods + 0.5) / sum(goods + 0.5) OVER (PARTITION BY characteristic) AS g,
              (bads + 0.5) / sum(bads + 0.5) OVER (PARTITION BY characteristic) AS b
    FROM bins
)
SELECT characteristic, bin, goods, bads, ln(g / b) AS woe,
       sum((g - b) * ln(g / b)) OVER (PARTITION BY characteristic) AS information_value
FROM shares
