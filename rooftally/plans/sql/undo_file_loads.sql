WITH {{staged_fields}}, picked AS ({{picked_by_name}})
SELECT * EXCLUDE (object_key, row_no)
FROM ({{loaded_records}})
WHERE regexp_replace(object_key, '/[^/]*$', '/_SUCCESS') IN (SELECT object_key FROM stage_objects)
