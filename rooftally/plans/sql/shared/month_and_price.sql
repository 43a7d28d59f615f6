-- The end of a grouping query: each series' newest price in each month.
table_id, property_type_id, date_trunc('month', period_begin)::DATE AS month,
first(median_sale_price ORDER BY last_updated DESC NULLS LAST, median_sale_price DESC) AS price
FROM market_facts
WHERE {{is_observation}} AND {{has_price}}
GROUP BY ALL
