WITH months AS (
    SELECT state_code, year(period_begin)::INT AS year, month(period_begin) AS month, monthname(period_begin) AS name,
           sum(homes_sold) AS sold
    FROM market_facts
    WHERE state_code IS NOT NULL AND period_begin IS NOT NULL AND isfinite(homes_sold)
    GROUP BY ALL
)
SELECT state_code, year,
       sum(sold) FILTER (month = 1) AS january,
       sum(sold) FILTER (month = 2) AS february,
       sum(sold) FILTER (month = 3) AS march,
       sum(sold) FILTER (month = 4) AS april,
       sum(sold) FILTER (month = 5) AS may,
       sum(sold) FILTER (month = 6) AS june,
       sum(sold) FILTER (month = 7) AS july,
       sum(sold) FILTER (month = 8) AS august,
       sum(sold) FILTER (month = 9) AS september,
       sum(sold) FILTER (month = 10) AS october,
       sum(sold) FILTER (month = 11) AS november,
       sum(sold) FILTER (month = 12) AS december,
       sum(sold) AS year_total, first(name ORDER BY sold DESC, month) AS peak_month
FROM months
GROUP BY state_code, year
