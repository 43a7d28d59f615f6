WITH records AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS readable
    FROM stage_records
),
fields AS MATERIALIZED (
    SELECT object_key, row_no, field.key AS name, field.id AS place, field.value ->> '$' AS text
    FROM records, json_each(CASE WHEN readable THEN payload ELSE '{}' END) AS field
),
table_columns AS ({{warehouse_columns}}),
picked AS ({{picked_by_name}})
SELECT object_key, if(object_key IN ({{announced_files}}), 'feed', 'catch_up') AS tried_by,
       if(file_columns IS NULL OR has_fault, 'skipped', 'loaded') AS status,
       if(status = 'loaded', coalesce(record_count, 0), 0) AS rows_loaded
FROM stage_objects
LEFT JOIN (SELECT object_key, count(*) AS record_count FROM records GROUP BY object_key) USING (object_key)
LEFT JOIN (SELECT DISTINCT object_key, true AS has_fault FROM ({{staged_faults}})) USING (object_key)
WHERE starts_with(object_key, 'transformed-data/') AND ends_with(lower(object_key), '.parquet')
