WITH {{numbered_extract}}
SELECT * REPLACE (replace(city, ',', '') AS city), {{staged_calendar}}
FROM (SELECT {{lenient_values}} FROM numbered WHERE row_id NOT IN ({{inferred_drops}}))
