WITH texts AS (SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM market_extract),
typed AS (
    SELECT {{lenient_values}}, extra_32,
           CASE WHEN regexp_full_match(trim(extra_2, ' '), {{decimal}}) THEN try_cast(extra_2 AS DOUBLE) END AS number
    FROM texts
),
sources AS (
    SELECT table_id, property_type_id, period_begin, CASE WHEN isfinite(number) THEN number END AS extra_2, extra_32
    FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY table_id, property_type_id, period_begin
        ORDER BY last_updated DESC NULLS LAST, extra_2 DESC NULLS LAST, extra_32 DESC NULLS LAST
    ) = 1
)
SELECT market_facts.*, {{table_calendar}}, extra_2, extra_32
FROM market_facts LEFT JOIN sources USING (table_id, property_type_id, period_begin)
