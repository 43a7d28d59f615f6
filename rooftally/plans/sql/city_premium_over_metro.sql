WITH kept AS (
    SELECT parent_metro_region_metro_code AS metro_code, table_id, property_type_id, period_begin,
           median_sale_price AS price, homes_sold
    FROM market_facts
    WHERE metro_code IS NOT NULL AND {{is_observation}} AND {{has_price}} AND {{has_sales}}
    QUALIFY row_number() OVER (
        PARTITION BY metro_code, table_id, property_type_id, period_begin
        ORDER BY last_updated DESC NULLS LAST, price DESC, homes_sold DESC
    ) = 1
),
halves AS (
    SELECT *, 2 * sum(homes_sold) OVER (area ORDER BY price) >= sum(homes_sold) OVER area AS reaches_half
    FROM kept
    WINDOW area AS (PARTITION BY metro_code, property_type_id, period_begin)
)
SELECT metro_code, table_id, property_type_id, period_begin, price,
       min(price) FILTER (reaches_half) OVER same AS metro_price, price / metro_price AS premium,
       rank() OVER (same ORDER BY price DESC) AS price_rank, count(*) OVER same AS peers
FROM halves
WINDOW same AS (PARTITION BY metro_code, property_type_id, period_begin)
