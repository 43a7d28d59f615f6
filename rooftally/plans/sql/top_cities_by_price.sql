WITH cities AS (
    SELECT state_code, property_type, year(period_begin)::INT AS year, table_id, max(city) AS city,
           sum(homes_sold) AS homes_sold, {{weighted_price}} AS weighted_price
    FROM market_facts
    WHERE COLUMNS(['state_code', 'property_type', 'table_id', 'period_begin']) IS NOT NULL
      AND {{has_price}} AND {{has_sales}}
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY state_code, property_type, year ORDER BY weighted_price DESC, table_id
)::INT AS price_rank
FROM cities
QUALIFY price_rank <= 10
