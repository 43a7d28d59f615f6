-- The warehouse table's columns; the first 24 are the core columns.
FROM (VALUES
    (1, 'period_begin', 'date'),
    (2, 'period_end', 'date'),
    (3, 'period_duration', 'int'),
    (4, 'region_type', 'string'),
    (5, 'region_type_id', 'int'),
    (6, 'table_id', 'bigint'),
    (7, 'is_seasonally_adjusted', 'string'),
    (8, 'city', 'string'),
    (9, 'state', 'string'),
    (10, 'state_code', 'string'),
    (11, 'property_type', 'string'),
    (12, 'property_type_id', 'int'),
    (13, 'median_sale_price', 'double'),
    (14, 'median_list_price', 'double'),
    (15, 'median_ppsf', 'double'),
    (16, 'median_list_ppsf', 'double'),
    (17, 'homes_sold', 'double'),
    (18, 'inventory', 'double'),
    (19, 'months_of_supply', 'double'),
    (20, 'median_dom', 'double'),
    (21, 'avg_sale_to_list', 'double'),
    (22, 'sold_above_list', 'double'),
    (23, 'parent_metro_region_metro_code', 'string'),
    (24, 'last_updated', 'timestamp_ntz'),
    (25, 'period_begin_in_years', 'string'),
    (26, 'period_end_in_years', 'string'),
    (27, 'period_begin_in_months', 'string'),
    (28, 'period_end_in_months', 'string')
) AS columns (col_position, column_name, data_type)
