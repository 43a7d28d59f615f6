SELECT regexp_replace(object_key, '/[^/]*$', '') AS folder, if(bool_or(is_bad), 'aborted', 'loaded') AS status,
       count(*) AS file_count, count(*) FILTER (is_bad) AS bad_files, min(object_key) FILTER (is_bad) AS first_bad_file,
       sum(records)::BIGINT AS rows_staged, if(bool_or(is_bad), 0, rows_staged) AS rows_loaded
FROM ({{checked_files}})
GROUP BY folder
