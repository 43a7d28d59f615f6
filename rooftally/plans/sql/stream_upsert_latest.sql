FROM market_updates
WHERE {{is_versioned}}
QUALIFY row_number() OVER (
    PARTITION BY table_id, property_type_id, period_begin
    ORDER BY last_updated DESC, {{greatest_row_first}}
) = 1
