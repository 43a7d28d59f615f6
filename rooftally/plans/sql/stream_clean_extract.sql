WITH seen AS (SELECT state_code, count(*) AS rows_seen FROM ({{extract_text}}) GROUP BY state_code),
staged AS (
    SELECT state_code, count(*) AS kept, count(*) FILTER (period_begin IS NULL OR period_end IS NULL) AS undated,
           max(period_begin) AS newest_period
    FROM ({{clean_extract}})
    GROUP BY state_code
)
SELECT state_code, rows_seen, coalesce(kept, 0) AS rows_staged, rows_seen - rows_staged AS rows_dropped,
       coalesce(undated, 0) AS undated_rows, newest_period
FROM seen LEFT JOIN staged USING (state_code)
