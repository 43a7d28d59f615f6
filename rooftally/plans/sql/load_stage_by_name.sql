WITH {{staged_fields}}, picked AS ({{picked_by_name}})
SELECT * EXCLUDE (object_key, row_no) FROM ({{loaded_records}})
