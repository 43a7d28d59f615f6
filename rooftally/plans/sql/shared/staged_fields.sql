-- Common table expressions: the records of data files, and each field of those that are JSON objects.
records AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS readable
    FROM stage_records
    WHERE {{is_data_file}}
),
fields AS MATERIALIZED (
    SELECT object_key, row_no, field.key AS name, field.id AS place, field.value ->> '$' AS text
    FROM records, json_each(CASE WHEN readable THEN payload ELSE '{}' END) AS field
),
table_columns AS ({{warehouse_columns}})
