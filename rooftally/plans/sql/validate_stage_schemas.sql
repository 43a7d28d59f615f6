WITH files AS (FROM stage_objects WHERE {{is_data_file}}),
found AS (
    SELECT object_key, lower(entry.col_name) AS column_name, first(entry.col_type ORDER BY place) AS file_type
    FROM files, unnest(file_columns) WITH ORDINALITY AS entries (entry, place)
    GROUP BY ALL
),
expected AS (
    SELECT object_key, column_name, replace(data_type, '_ntz', '') AS table_type
    FROM files, ({{warehouse_columns}})
    WHERE file_columns IS NOT NULL
)
SELECT object_key, column_name,
       CASE WHEN file_type IS NULL THEN 'missing'
            WHEN table_type IS NULL THEN 'extra'
            WHEN table_type = 'date' AND file_type = 'timestamp' THEN 'timestamp_for_date'
            ELSE 'type_differs' END AS issue,
       file_type, table_type
FROM found FULL JOIN expected USING (object_key, column_name)
WHERE file_type IS DISTINCT FROM table_type
UNION ALL
SELECT object_key, '*', 'unreadable', NULL, NULL FROM files WHERE file_columns IS NULL
