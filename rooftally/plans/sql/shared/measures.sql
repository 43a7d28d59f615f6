COLUMNS('^(median_.*|homes_sold|inventory|months_of_supply|avg_sale_to_list|sold_above_list)$')
