WITH {{staged_fields}}, picked AS ({{picked_by_name}})
SELECT * EXCLUDE (object_key)
FROM ({{typed_records}})
WHERE object_key = (
    SELECT object_key FROM stage_objects WHERE {{is_data_file}} ORDER BY size_bytes DESC, object_key LIMIT 1
)
