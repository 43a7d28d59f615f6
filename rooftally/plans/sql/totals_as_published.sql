WITH used AS (FROM ({{published}}) WHERE {{is_versioned}} AND isfinite(homes_sold)),
known AS (
    FROM (SELECT DISTINCT last_updated::DATE AS as_of FROM used) JOIN used ON last_updated::DATE <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, table_id, property_type_id, period_begin
        ORDER BY last_updated DESC, homes_sold DESC, state_code DESC NULLS LAST
    ) = 1
)
SELECT as_of, state_code, period_begin, count(*) AS observations, sum(homes_sold) AS homes_sold FROM known GROUP BY ALL
