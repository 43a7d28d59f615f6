WITH prices AS (SELECT parent_metro_region_metro_code AS metro_code, {{month_and_price}}),
moved_on AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM prices),
links AS (
    SELECT metro_code, month, count(earlier.price) AS matched_series,
           coalesce(geomean(now.price / earlier.price), 1) AS link
    FROM prices AS now LEFT JOIN moved_on AS earlier USING (metro_code, table_id, property_type_id, month)
    WHERE metro_code IS NOT NULL
    GROUP BY metro_code, month
)
SELECT *, 100 * product(link) OVER (PARTITION BY metro_code ORDER BY month) AS price_index FROM links
