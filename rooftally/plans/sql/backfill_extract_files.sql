WITH readable AS (
    FROM (SELECT file_name, line_no, {{lenient_values}} FROM ({{parsed_lines}}))
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan({{measures}})
)
SELECT * REPLACE (replace(city, ',', '') AS city), {{table_calendar}}
FROM readable
QUALIFY row_number() OVER (
    PARTITION BY table_id, property_type_id, period_begin ORDER BY last_updated DESC, file_name DESC, line_no DESC
) = 1
