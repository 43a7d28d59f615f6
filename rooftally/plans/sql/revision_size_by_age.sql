WITH releases AS (
    SELECT period_begin, last_updated, bool_or(incoming) AS incoming, max(median_sale_price) AS price,
           lag(price) OVER (PARTITION BY table_id, property_type_id, period_begin ORDER BY last_updated) AS previous
    FROM ({{published}})
    WHERE {{is_versioned}} AND {{has_price}}
    GROUP BY table_id, property_type_id, period_begin, last_updated
)
SELECT date_diff('month', period_begin, last_updated::DATE)::INT AS age_months, count(*) AS releases,
       count(*) FILTER (previous IS NULL) AS first_releases, count(*) FILTER (price <> previous) AS revisions,
       avg(abs(price - previous) / previous) FILTER (price <> previous) AS mean_change,
       max(abs(price - previous) / previous) FILTER (price <> previous) AS max_change
FROM releases
WHERE incoming
GROUP BY age_months
