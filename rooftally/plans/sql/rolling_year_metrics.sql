WITH kept AS (
    SELECT table_id, property_type_id, date_trunc('month', period_begin)::DATE AS month,
           median_sale_price AS price, homes_sold AS sold
    FROM market_facts
    WHERE {{is_observation}} AND {{has_price}} AND {{has_sales}}
    QUALIFY row_number() OVER (
        PARTITION BY table_id, property_type_id, month ORDER BY last_updated DESC NULLS LAST, price DESC, sold DESC
    ) = 1
)
SELECT table_id, property_type_id, now.month, count(*)::INT AS months_present, sum(other.sold) AS homes_sold_12m,
       sum(other.price * other.sold) / sum(other.sold) AS weighted_price_12m,
       min(other.price) AS low_price_12m, max(other.price) AS high_price_12m
FROM kept AS now JOIN kept AS other USING (table_id, property_type_id)
WHERE date_diff('month', other.month, now.month) BETWEEN 0 AND 11
GROUP BY ALL
