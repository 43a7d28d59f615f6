WITH releases AS (
    SELECT table_id, property_type_id, period_begin, last_updated,
           if(isfinite(median_sale_price), median_sale_price, NULL) AS price,
           if(isfinite(homes_sold), homes_sold, NULL) AS sold
    FROM ({{published}})
    WHERE {{is_versioned}}
    QUALIFY row_number() OVER (
        PARTITION BY table_id, property_type_id, period_begin, last_updated
        ORDER BY price DESC NULLS LAST, sold DESC NULLS LAST
    ) = 1
),
starts AS (
    FROM releases
    WINDOW timeline AS (PARTITION BY table_id, property_type_id, period_begin ORDER BY last_updated)
    QUALIFY row_number() OVER timeline = 1
         OR price IS DISTINCT FROM lag(price) OVER timeline
         OR sold IS DISTINCT FROM lag(sold) OVER timeline
)
SELECT table_id, property_type_id, period_begin, row_number() OVER versions::INT AS version,
       price AS median_sale_price, sold AS homes_sold, last_updated AS valid_from,
       lead(last_updated) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY table_id, property_type_id, period_begin ORDER BY last_updated)
