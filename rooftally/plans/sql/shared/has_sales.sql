(isfinite(homes_sold) AND homes_sold > 0)
