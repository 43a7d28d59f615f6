-- The core columns of each data line, as text.
WITH {{split_lines}}
SELECT file_name, line_no,
       nullif(fields[list_position(names, 'period_begin')], '') AS period_begin,
       nullif(fields[list_position(names, 'period_end')], '') AS period_end,
       nullif(fields[list_position(names, 'period_duration')], '') AS period_duration,
       nullif(fields[list_position(names, 'region_type')], '') AS region_type,
       nullif(fields[list_position(names, 'region_type_id')], '') AS region_type_id,
       nullif(fields[list_position(names, 'table_id')], '') AS table_id,
       nullif(fields[list_position(names, 'is_seasonally_adjusted')], '') AS is_seasonally_adjusted,
       nullif(fields[list_position(names, 'city')], '') AS city,
       nullif(fields[list_position(names, 'state')], '') AS state,
       nullif(fields[list_position(names, 'state_code')], '') AS state_code,
       nullif(fields[list_position(names, 'property_type')], '') AS property_type,
       nullif(fields[list_position(names, 'property_type_id')], '') AS property_type_id,
       nullif(fields[list_position(names, 'median_sale_price')], '') AS median_sale_price,
       nullif(fields[list_position(names, 'median_list_price')], '') AS median_list_price,
       nullif(fields[list_position(names, 'median_ppsf')], '') AS median_ppsf,
       nullif(fields[list_position(names, 'median_list_ppsf')], '') AS median_list_ppsf,
       nullif(fields[list_position(names, 'homes_sold')], '') AS homes_sold,
       nullif(fields[list_position(names, 'inventory')], '') AS inventory,
       nullif(fields[list_position(names, 'months_of_supply')], '') AS months_of_supply,
       nullif(fields[list_position(names, 'median_dom')], '') AS median_dom,
       nullif(fields[list_position(names, 'avg_sale_to_list')], '') AS avg_sale_to_list,
       nullif(fields[list_position(names, 'sold_above_list')], '') AS sold_above_list,
       nullif(fields[list_position(names, 'parent_metro_region_metro_code')], '') AS parent_metro_region_metro_code,
       nullif(fields[list_position(names, 'last_updated')], '') AS last_updated
FROM split JOIN headers USING (file_name)
WHERE line_no > header_line AND line_text <> ''
