SELECT *, date_diff('month', period_begin, max(period_begin) OVER ())::INT AS months_behind
FROM market_facts
WHERE {{is_observation}}
QUALIFY row_number() OVER (
    PARTITION BY table_id, property_type_id
    ORDER BY period_begin DESC, last_updated DESC NULLS LAST, {{greatest_row_first}}
) = 1
