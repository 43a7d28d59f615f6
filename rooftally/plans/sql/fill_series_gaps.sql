WITH prices AS (SELECT {{month_and_price}}),
months AS (
    SELECT table_id, property_type_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM prices
    GROUP BY table_id, property_type_id
)
SELECT table_id, property_type_id, months.month, price,
       date_diff('month', prices.month, months.month)::INT AS months_stale,
       if(months_stale = 0, 0, count(*) OVER (PARTITION BY table_id, property_type_id, prices.month) - 1)::INT AS gap_length
FROM months ASOF JOIN prices USING (table_id, property_type_id, month)
