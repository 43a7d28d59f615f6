WITH totals AS (
    SELECT state_code, date_trunc('month', period_begin)::DATE AS month, sum(homes_sold) AS homes_sold
    FROM market_facts
    WHERE state_code IS NOT NULL AND period_begin IS NOT NULL AND {{has_sales}}
    GROUP BY ALL
),
trends AS (
    SELECT now.state_code, now.month, now.homes_sold,
           CASE WHEN count(*) = 13
                THEN sum(near.homes_sold / if(abs(date_diff('month', now.month, near.month)) = 6, 24, 12)) END AS trend
    FROM totals AS now
    JOIN totals AS near ON near.state_code = now.state_code AND abs(date_diff('month', now.month, near.month)) <= 6
    GROUP BY now.state_code, now.month, now.homes_sold
),
ratios AS (SELECT state_code, month(month) AS number, avg(homes_sold / trend) AS ratio FROM trends GROUP BY ALL),
factors AS (
    SELECT state_code, number, if(count(ratio) OVER area = 12, ratio / avg(ratio) OVER area, NULL) AS seasonal_factor
    FROM ratios
    WINDOW area AS (PARTITION BY state_code)
)
SELECT trends.*, seasonal_factor, homes_sold / seasonal_factor AS adjusted_sales
FROM trends JOIN factors ON factors.state_code = trends.state_code AND number = month(trends.month)
