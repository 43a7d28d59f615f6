(isfinite(median_sale_price) AND median_sale_price > 0)
