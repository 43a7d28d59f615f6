WITH stored AS (
    SELECT table_id, property_type_id, period_begin, max(last_updated) AS stored_at,
           first(median_sale_price ORDER BY last_updated DESC, median_sale_price DESC) AS stored_price
    FROM market_facts
    WHERE {{is_versioned}} AND {{has_price}}
    GROUP BY ALL
)
SELECT DISTINCT table_id, property_type_id, period_begin, last_updated, median_sale_price AS new_price, stored_price,
       median_sale_price / stored_price AS price_ratio
FROM market_updates JOIN stored USING (table_id, property_type_id, period_begin)
WHERE {{has_price}} AND last_updated > stored_at AND 10 * abs(median_sale_price - stored_price) > stored_price
