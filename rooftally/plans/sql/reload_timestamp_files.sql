WITH {{staged_fields}},
picked AS (
    SELECT * REPLACE (CASE WHEN data_type = 'date' AND {{is_timestamp}} THEN left(text, 10) ELSE text END AS text)
    FROM ({{picked_by_name}})
),
files AS (
    FROM (SELECT object_key, unnest(file_columns, recursive := true) FROM stage_objects)
    WHERE lower(col_name) IN ('period_begin', 'period_end') AND col_type = 'timestamp'
)
FROM ({{loaded_records}}) SEMI JOIN files USING (object_key)
