WITH heard AS (
    SELECT object_key, count(DISTINCT notice_id) FILTER (event_name = 'Put') AS puts,
           min(received_at) FILTER (event_name = 'Put') AS first_heard,
           first(event_name = 'Delete' ORDER BY event_time DESC, event_name = 'Delete' DESC) AS ends_in_delete
    FROM stage_notices
    GROUP BY object_key
),
sizes AS (SELECT object_key, count(*) AS records FROM stage_records GROUP BY object_key)
SELECT object_key,
       CASE WHEN size_bytes IS NULL THEN if(ends_in_delete, 'deleted', 'vanished')
            WHEN puts > 0 THEN 'announced'
            WHEN puts = 0 THEN 'other_event'
            ELSE 'unannounced' END AS status,
       coalesce(puts, 0) AS put_events, first_heard,
       if(status IN ('other_event', 'unannounced'), coalesce(records, 0), 0) AS rows_missed
FROM stage_objects FULL JOIN heard USING (object_key) LEFT JOIN sizes USING (object_key)
WHERE {{is_data_file}}
