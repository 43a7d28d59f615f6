WITH cells AS (
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM market_extract) UNPIVOT (text FOR column_name IN (COLUMNS(*)))
),
classed AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'integer'
                   WHEN regexp_full_match(trim(text, ' '), {{decimal}} || '|NaN') THEN 'decimal'
                   WHEN strftime(try_strptime(text, '%Y-%m-%d'), '%Y-%m-%d') = text AND text LIKE '%-%-%' THEN 'date'
                   WHEN try_strptime(text, '%Y-%m-%d %H:%M:%S')::VARCHAR = text AND text LIKE '%:%' THEN 'timestamp'
                   ELSE 'other' END AS class
    FROM cells
)
SELECT column_name,
       CASE WHEN count(class) = 0 THEN 'string'
            WHEN bool_and(class = 'integer' AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(class = 'integer') THEN 'bigint'
            WHEN bool_and(class IN ('integer', 'decimal')) THEN 'double'
            WHEN bool_and(class = 'date') THEN 'date'
            WHEN bool_and(class IN ('date', 'timestamp')) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (class = 'integer') AS integer_values,
       count(*) FILTER (class = 'decimal') AS decimal_values,
       count(*) FILTER (class = 'date') AS date_values,
       count(*) FILTER (class = 'timestamp') AS timestamp_values,
       count(*) FILTER (class = 'other') AS other_values
FROM (SELECT column_name FROM (DESCRIBE market_extract)) LEFT JOIN classed USING (column_name)
GROUP BY column_name
