-- Each existing data file, whether it is bad, and its number of records.
WITH {{staged_fields}}, picked AS ({{picked_by_name}})
SELECT object_key, file_columns IS NULL OR object_key IN (SELECT object_key FROM ({{staged_faults}})) AS is_bad,
       (SELECT count(*) FROM records WHERE records.object_key = stage_objects.object_key) AS records
FROM stage_objects
WHERE {{is_data_file}}
