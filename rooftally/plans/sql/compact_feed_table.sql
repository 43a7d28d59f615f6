WITH {{staged_fields}}, picked AS ({{picked_by_name}})
SELECT * EXCLUDE (object_key, row_no)
FROM ({{loaded_records}})
WHERE object_key IN ({{announced_files}})
  AND object_key IN (SELECT object_key FROM stage_objects WHERE file_columns IS NOT NULL)
