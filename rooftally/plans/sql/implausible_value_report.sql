WITH judged AS (
    SELECT table_id, property_type_id, period_begin, last_updated, concat_ws(
        ',',
        CASE WHEN least(median_sale_price, median_list_price, median_ppsf, median_list_ppsf) <= 0
             THEN 'price_not_positive' END,
        CASE WHEN median_sale_price > 0 AND median_list_price > 0
              AND greatest(median_sale_price, median_list_price) > 5 * least(median_sale_price, median_list_price)
             THEN 'sale_far_from_list' END,
        CASE WHEN homes_sold < 0 OR inventory < 0 THEN 'negative_count' END,
        CASE WHEN median_dom < 0 THEN 'negative_days' END,
        CASE WHEN sold_above_list NOT BETWEEN 0 AND 1 THEN 'share_out_of_range' END,
        CASE WHEN abs(months_of_supply - inventory / if(homes_sold > 0, homes_sold, NULL)) > 0.1
             THEN 'supply_mismatch' END,
        CASE WHEN period_end < period_begin THEN 'period_reversed' END,
        CASE WHEN last_updated < period_begin THEN 'published_early' END
    ) AS broken_rules
    FROM ({{finite_facts}})
)
FROM judged WHERE broken_rules <> ''
