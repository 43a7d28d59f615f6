sum(median_sale_price * homes_sold) FILTER ({{has_price}} AND {{has_sales}})
    / sum(homes_sold) FILTER ({{has_price}} AND {{has_sales}})
