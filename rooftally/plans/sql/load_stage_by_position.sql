WITH {{staged_fields}},
files AS (FROM stage_objects WHERE len(file_columns) = 28),
picked AS (
    SELECT object_key, row_no, column_name, data_type, text
    FROM (SELECT object_key, column_name, data_type, file_columns[col_position].col_name AS name
          FROM files, table_columns)
    JOIN fields USING (object_key, name)
    QUALIFY row_number() OVER (PARTITION BY object_key, row_no, column_name ORDER BY place) = 1
)
SELECT * EXCLUDE (object_key, row_no) FROM ({{loaded_records}}) SEMI JOIN files USING (object_key)
