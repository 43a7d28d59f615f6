-- Common table expressions: each line's unquoted fields, and each file's header.
split AS (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || chr(9), '("(?:\\"|[^"])*"|[^\t]*)\t', 1)] AS fields
    FROM extract_lines
),
headers AS (
    SELECT file_name, min(line_no) AS header_line, [lower(name) FOR name IN arg_min(fields, line_no)] AS names
    FROM split
    GROUP BY file_name
)
