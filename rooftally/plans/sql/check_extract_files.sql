WITH {{split_lines}},
core AS (SELECT list(column_name ORDER BY column_name) AS wanted FROM ({{warehouse_columns}}) WHERE col_position <= 24),
lists AS (
    SELECT *, [name FOR name IN wanted IF NOT list_contains(names, name)] AS missing,
           [name FOR name IN list_sort(list_distinct(names)) IF len([n FOR n IN names IF n = name]) > 1] AS repeated
    FROM headers, core
)
SELECT file_name, len(names)::INT AS header_fields,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(repeated, ','), '') AS repeated_columns,
       count(*) FILTER (line_no > header_line AND line_text <> '') AS data_lines,
       count(*) FILTER (line_no > header_line AND line_text = '') AS empty_lines,
       count(*) FILTER (line_text <> '' AND len(fields) < len(names)) AS short_lines,
       count(*) FILTER (line_text <> '' AND len(fields) > len(names)) AS long_lines,
       len(missing) + len(repeated) = 0 AS usable
FROM split JOIN lists USING (file_name)
GROUP BY file_name, names, missing, repeated
