WITH periods AS (SELECT period_begin AS begin_text, period_end AS end_text, {{period_dates}} FROM ({{extract_text}}))
SELECT CASE WHEN begin_text IS NULL OR end_text IS NULL THEN 'missing'
            WHEN period_begin IS NULL OR period_end IS NULL THEN 'unreadable'
            WHEN period_end < period_begin THEN 'reversed'
            WHEN day(period_begin) <> 1 OR period_end <> last_day(period_begin) THEN 'not_a_month'
            WHEN contains(begin_text || end_text, ':') THEN 'has_time'
            ELSE 'ok' END AS finding,
       year(period_begin)::INT AS year, monthname(period_begin) AS month_name, count(*) AS row_count
FROM periods
GROUP BY ALL
