WITH cleaned AS ({{clean_extract}}),
contents AS (
    SELECT state_code, period_begin, false AS afterwards FROM market_facts
    UNION ALL SELECT state_code, period_begin, true FROM cleaned
    UNION ALL SELECT state_code, period_begin, true FROM market_facts WHERE NOT EXISTS (FROM cleaned)
)
SELECT state_code, count(*) FILTER (NOT afterwards) AS rows_before, count(*) FILTER (afterwards) AS rows_after,
       max(period_begin) FILTER (NOT afterwards) AS newest_before, max(period_begin) FILTER (afterwards) AS newest_after
FROM contents
GROUP BY state_code
