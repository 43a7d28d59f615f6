WITH announced AS (
    SELECT object_key, min(event_time) AS first_put
    FROM stage_notices
    WHERE event_name = 'Put' AND {{is_data_file}}
    GROUP BY object_key
)
SELECT object_key, first_put,
       CASE WHEN is_bad THEN 'skipped' WHEN NOT is_bad THEN 'loaded' ELSE 'missing' END AS status,
       if(status = 'loaded', records, 0) AS rows_loaded
FROM announced LEFT JOIN ({{checked_files}}) USING (object_key)
