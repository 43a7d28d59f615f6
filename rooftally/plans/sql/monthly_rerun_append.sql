SELECT year(period_begin)::INT AS year, count(*) FILTER (run = 1) AS first_run_rows,
       count(*) FILTER (run = 2) AS second_run_rows, count(*) AS number_of_records,
       count(DISTINCT (table_id, property_type_id, period_begin)) FILTER {{is_observation}} AS observations
FROM (SELECT *, 1 AS run FROM market_facts UNION ALL BY NAME SELECT *, 2 AS run FROM ({{clean_extract}}))
GROUP BY ALL
