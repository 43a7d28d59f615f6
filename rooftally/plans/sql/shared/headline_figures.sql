count(*) AS row_count, sum(homes_sold) AS homes_sold,
{{weighted_price}} AS weighted_price, avg(median_dom) AS mean_dom, avg(avg_sale_to_list) AS mean_sale_to_list
