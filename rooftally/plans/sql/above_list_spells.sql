WITH months AS (
    SELECT table_id, property_type_id, date_trunc('month', period_begin)::DATE AS month,
           first(avg_sale_to_list ORDER BY last_updated DESC NULLS LAST, avg_sale_to_list DESC) AS ratio
    FROM market_facts
    WHERE {{is_observation}} AND isfinite(avg_sale_to_list)
    GROUP BY ALL
),
hot AS (
    SELECT *,
           date_diff('month', lag(month) OVER (PARTITION BY table_id, property_type_id ORDER BY month), month) AS step
    FROM months
    WHERE ratio > 1
),
spells AS (
    SELECT *, max(month) FILTER (step IS DISTINCT FROM 1)
                  OVER (PARTITION BY table_id, property_type_id ORDER BY month) AS first_month
    FROM hot
)
SELECT table_id, property_type_id, first_month, max(month) AS last_month, count(*)::INT AS spell_months,
       max(ratio) AS peak_ratio, last_month = (SELECT max(month) FROM months) AS ongoing
FROM spells
GROUP BY table_id, property_type_id, first_month
