WITH sides AS (
    SELECT *, 'old' AS side FROM market_facts
    UNION ALL BY NAME SELECT {{lenient_values}}, 'new' AS side FROM ({{extract_text}})
),
newest AS (
    SELECT side, table_id, property_type_id, period_begin,
           if(isfinite(median_sale_price), median_sale_price, NULL) AS price,
           if(isfinite(homes_sold), homes_sold, NULL) AS sold, if(isfinite(inventory), inventory, NULL) AS stock
    FROM sides
    WHERE {{is_observation}}
    QUALIFY row_number() OVER (
        PARTITION BY side, table_id, property_type_id, period_begin
        ORDER BY last_updated DESC NULLS LAST, price DESC NULLS LAST, sold DESC NULLS LAST, stock DESC NULLS LAST
    ) = 1
)
SELECT table_id, property_type_id, period_begin,
       CASE WHEN a.side IS NULL THEN 'new' WHEN b.side IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       a.price AS old_price, b.price AS new_price, a.sold AS old_homes_sold, b.sold AS new_homes_sold,
       a.stock AS old_inventory, b.stock AS new_inventory
FROM (FROM newest WHERE side = 'old') a
FULL JOIN (FROM newest WHERE side = 'new') b USING (table_id, property_type_id, period_begin)
WHERE a.side IS NULL OR b.side IS NULL OR (a.price, a.sold, a.stock) IS DISTINCT FROM (b.price, b.sold, b.stock)
