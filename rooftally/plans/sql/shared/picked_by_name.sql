-- Each record's first field of each table column's name, in any case.
SELECT object_key, row_no, column_name, data_type, text
FROM fields JOIN table_columns ON lower(name) = column_name
QUALIFY row_number() OVER (PARTITION BY object_key, row_no, column_name ORDER BY place) = 1
