WITH {{numbered_extract}},
typed AS (
    SELECT {{lenient_values}},
           row_id IN (SELECT row_id FROM cells WHERE text IS NULL OR data_type = 'double' AND text = 'NaN') AS dropped
    FROM numbered
)
SELECT state_code, property_type, count(*) AS raw_rows, count(*) FILTER (dropped) AS dropped_rows,
       dropped_rows / raw_rows AS dropped_share,
       coalesce(sum(homes_sold) FILTER (dropped AND NOT isnan(homes_sold)), 0) AS homes_sold_lost,
       avg(median_sale_price) FILTER (NOT dropped AND NOT isnan(median_sale_price)) AS kept_price,
       avg(median_sale_price) FILTER (dropped AND NOT isnan(median_sale_price)) AS dropped_price
FROM typed
GROUP BY state_code, property_type
