WITH bands AS (
    SELECT year(period_begin)::INT AS year, property_type,
           (floor(least(median_sale_price, 2000000) / 50000) * 50000)::BIGINT AS band_from,
           count(*) AS row_count, sum(homes_sold) AS homes_sold
    FROM market_facts
    WHERE property_type IS NOT NULL AND period_begin IS NOT NULL AND {{has_price}} AND {{has_sales}}
    GROUP BY ALL
)
SELECT *, sum(homes_sold) OVER (histogram ORDER BY band_from) / sum(homes_sold) OVER histogram AS cumulative_share
FROM bands
WINDOW histogram AS (PARTITION BY year, property_type)
