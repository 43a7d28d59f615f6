-- The extract cleaned under the typed reading, without calendar columns.
SELECT * REPLACE (replace(city, ',', '') AS city)
FROM (SELECT {{lenient_values}} FROM ({{extract_text}}) WHERE COLUMNS(*) IS NOT NULL)
WHERE NOT isnan({{measures}}) AND COLUMNS('duration|_id$') IS NOT NULL
