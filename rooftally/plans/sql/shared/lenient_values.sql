-- Select list: core text columns in their warehouse types, by the rules for extracts.
{{period_dates}},
CASE WHEN regexp_full_match(COLUMNS('duration|type_id'), ' *[+-]?\d+ *')
     THEN try_cast(COLUMNS('duration|type_id') AS INT) END,
CASE WHEN regexp_full_match(table_id, ' *[+-]?\d+ *') THEN try_cast(table_id AS BIGINT) END AS table_id,
CASE WHEN regexp_full_match(trim({{measures}}, ' '), {{decimal}} || '|NaN') THEN try_cast({{measures}} AS DOUBLE) END,
CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
     THEN try_strptime(last_updated, '%Y-%m-%d %H:%M:%S') END AS last_updated,
region_type, is_seasonally_adjusted, city, state, state_code, property_type, parent_metro_region_metro_code
