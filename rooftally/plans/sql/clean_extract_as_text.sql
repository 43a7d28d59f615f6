WITH dated AS (
    SELECT * EXCLUDE (period_begin, period_end), {{period_dates}}
    FROM ({{extract_text}})
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT * REPLACE (replace(city, ',', '') AS city), {{staged_calendar}} FROM dated
