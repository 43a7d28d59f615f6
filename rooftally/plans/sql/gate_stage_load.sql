WITH {{staged_fields}}, picked AS ({{picked_by_name}}),
judged AS (
    SELECT object_key,
           CASE WHEN file_columns IS NULL THEN 'unreadable' WHEN faults > 0 THEN 'errors' ELSE 'ok' END AS verdict,
           coalesce(record_count, 0) AS row_count, coalesce(faults, 0) AS error_count, first_error_row
    FROM stage_objects
    LEFT JOIN (SELECT object_key, count(*) AS record_count FROM records GROUP BY ALL) USING (object_key)
    LEFT JOIN (
        SELECT object_key, count(*) AS faults, min(row_no) AS first_error_row FROM ({{staged_faults}}) GROUP BY ALL
    ) USING (object_key)
    WHERE {{is_data_file}}
)
SELECT *, bool_and(verdict = 'ok') OVER () AS stage_passes FROM judged
