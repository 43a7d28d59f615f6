WITH measures AS (FROM ({{warehouse_columns}}) WHERE data_type = 'double'),
cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_id, property_type, {{measures}} FROM ({{finite_facts}}))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({{measures}}))
    JOIN measures USING (column_name)
)
SELECT property_type, a.column_name AS measure_a, b.column_name AS measure_b,
       count(a.value + b.value) AS pair_rows,
       CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
             AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (row_id, property_type)
WHERE a.col_position < b.col_position
GROUP BY ALL
