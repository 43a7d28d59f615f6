WITH newest AS (
    FROM market_updates
    WHERE state_code IS NOT NULL AND {{is_versioned}} AND {{has_price}} AND {{has_sales}}
    QUALIFY row_number() OVER (
        PARTITION BY state_code, table_id, property_type_id, period_begin
        ORDER BY last_updated DESC, median_sale_price DESC, homes_sold DESC
    ) = 1
)
SELECT state_code, period_begin, count(*) AS observations, sum(homes_sold) AS homes_sold,
       {{weighted_price}} AS weighted_price
FROM newest
GROUP BY ALL
