WITH contents AS (
    SELECT period_begin, true AS stored FROM market_facts UNION ALL SELECT period_begin, false FROM ({{clean_extract}})
),
marked AS (
    SELECT *, year(period_begin)::INT AS year,
           coalesce(year = (SELECT year(max(period_begin)) FROM contents WHERE NOT stored), false) AS refreshed
    FROM contents
)
SELECT year, refreshed, count(*) FILTER (stored) AS rows_before, count(*) FILTER (stored <> refreshed) AS rows_after,
       max(period_begin) FILTER (stored <> refreshed) AS last_period
FROM marked
GROUP BY year, refreshed
HAVING rows_after > 0
