WITH prices AS (SELECT {{month_and_price}})
SELECT table_id, property_type_id, now.month, now.price,
       now.price / max(other.price) FILTER (date_diff('month', other.month, now.month) = 1) AS month_ratio,
       now.price / max(other.price) FILTER (date_diff('month', other.month, now.month) = 12) AS year_ratio
FROM prices AS now JOIN prices AS other USING (table_id, property_type_id)
GROUP BY table_id, property_type_id, now.month, now.price
