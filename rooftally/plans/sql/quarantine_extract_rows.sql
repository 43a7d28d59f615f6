WITH raw AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM market_extract),
numbered AS (SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id))::VARCHAR, '') FROM raw),
faults AS (
    SELECT row_id,
           string_agg(column_name, ',' ORDER BY col_position) FILTER (text IS NULL OR is_nan) AS missing,
           string_agg(column_name, ',' ORDER BY col_position)
               FILTER (text IS NOT NULL AND NOT is_nan AND NOT well_formed) AS malformed
    FROM ({{extract_cells}})
    GROUP BY row_id
)
SELECT table_id, property_type_id, period_begin, city,
       coalesce(missing, '') AS missing_columns, coalesce(malformed, '') AS malformed_columns
FROM raw JOIN faults USING (row_id)
WHERE coalesce(missing, malformed) IS NOT NULL
