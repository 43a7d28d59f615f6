WITH {{staged_fields}},
picked AS (
    SELECT object_key, row_no, column_name, data_type,
           CASE WHEN name = 'period_begin' AND {{is_timestamp}} THEN left(text, 10) ELSE text END AS text
    FROM fields JOIN table_columns ON name = column_name
    QUALIFY row_number() OVER (PARTITION BY object_key, row_no, column_name ORDER BY place) = 1
)
SELECT * EXCLUDE (object_key, row_no) FROM ({{loaded_records}})
