SELECT object_key, regexp_replace(object_key, '/[^/]*$', '') AS folder,
       regexp_extract(object_key, '[^/]*$') AS file_name, size_bytes, modified_at,
       ends_with(object_key, '.parquet') AS matches_pattern,
       folder || '/_SUCCESS' IN (SELECT object_key FROM stage_objects) AS folder_complete,
       (SELECT count(*) FROM stage_records WHERE stage_records.object_key = staged.object_key) AS row_count
FROM stage_objects AS staged
WHERE starts_with(object_key, 'transformed-data/')
