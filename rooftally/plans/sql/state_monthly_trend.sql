SELECT state_code, date_trunc('month', period_begin)::DATE AS month,
       sum(homes_sold) AS homes_sold, sum(inventory) AS inventory,
       sum(inventory) FILTER (homes_sold > 0)
           / sum(homes_sold) FILTER (homes_sold > 0 AND inventory IS NOT NULL) AS supply_months,
       {{weighted_price}} AS weighted_price,
       sum(sold_above_list * homes_sold) FILTER (homes_sold > 0)
           / sum(homes_sold) FILTER (homes_sold > 0 AND sold_above_list IS NOT NULL) AS above_list_share
FROM ({{finite_facts}})
WHERE state_code IS NOT NULL AND period_begin IS NOT NULL
GROUP BY state_code, month
