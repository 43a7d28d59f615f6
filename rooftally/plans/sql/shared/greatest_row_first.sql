-- Sort keys that put the greatest of an observation's equally new rows first.
period_end DESC NULLS LAST,
period_duration DESC NULLS LAST,
region_type DESC NULLS LAST,
region_type_id DESC NULLS LAST,
is_seasonally_adjusted DESC NULLS LAST,
city DESC NULLS LAST,
state DESC NULLS LAST,
state_code DESC NULLS LAST,
property_type DESC NULLS LAST,
median_sale_price DESC NULLS LAST,
median_list_price DESC NULLS LAST,
median_ppsf DESC NULLS LAST,
median_list_ppsf DESC NULLS LAST,
homes_sold DESC NULLS LAST,
inventory DESC NULLS LAST,
months_of_supply DESC NULLS LAST,
median_dom DESC NULLS LAST,
avg_sale_to_list DESC NULLS LAST,
sold_above_list DESC NULLS LAST,
parent_metro_region_metro_code DESC NULLS LAST
