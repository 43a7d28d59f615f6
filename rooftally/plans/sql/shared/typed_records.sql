-- Every record in the table's types, with null for a value that fails.
SELECT object_key, row_no,
       try(texts['period_begin']::DATE) AS period_begin,
       try(texts['period_end']::DATE) AS period_end,
       try(texts['period_duration']::INT) AS period_duration,
       texts['region_type'] AS region_type,
       try(texts['region_type_id']::INT) AS region_type_id,
       try(texts['table_id']::BIGINT) AS table_id,
       texts['is_seasonally_adjusted'] AS is_seasonally_adjusted,
       texts['city'] AS city,
       texts['state'] AS state,
       texts['state_code'] AS state_code,
       texts['property_type'] AS property_type,
       try(texts['property_type_id']::INT) AS property_type_id,
       try(texts['median_sale_price']::DOUBLE) AS median_sale_price,
       try(texts['median_list_price']::DOUBLE) AS median_list_price,
       try(texts['median_ppsf']::DOUBLE) AS median_ppsf,
       try(texts['median_list_ppsf']::DOUBLE) AS median_list_ppsf,
       try(texts['homes_sold']::DOUBLE) AS homes_sold,
       try(texts['inventory']::DOUBLE) AS inventory,
       try(texts['months_of_supply']::DOUBLE) AS months_of_supply,
       try(texts['median_dom']::DOUBLE) AS median_dom,
       try(texts['avg_sale_to_list']::DOUBLE) AS avg_sale_to_list,
       try(texts['sold_above_list']::DOUBLE) AS sold_above_list,
       texts['parent_metro_region_metro_code'] AS parent_metro_region_metro_code,
       try(texts['last_updated']::TIMESTAMP) AS last_updated,
       texts['period_begin_in_years'] AS period_begin_in_years,
       texts['period_end_in_years'] AS period_end_in_years,
       texts['period_begin_in_months'] AS period_begin_in_months,
       texts['period_end_in_months'] AS period_end_in_months
FROM records
LEFT JOIN (
    SELECT object_key, row_no, map_from_entries(list((column_name, text))) AS texts
    FROM picked ANTI JOIN ({{staged_faults}}) USING (object_key, row_no, column_name)
    GROUP BY ALL
) USING (object_key, row_no)
