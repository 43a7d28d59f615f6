SELECT state_code, replace(city, ',', '') AS clean_city, count(*) AS row_count,
       count(*) FILTER (contains(city, ',')) AS changed_rows,
       count(DISTINCT city) AS spellings, count(DISTINCT table_id) AS region_ids
FROM market_extract
WHERE city <> ''
GROUP BY state_code, clean_city
HAVING changed_rows > 0
