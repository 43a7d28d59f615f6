WITH sides AS (
    SELECT false AS is_incoming, period_begin, {{measures}} FROM market_facts
    UNION ALL BY NAME
    SELECT true AS is_incoming, period_begin, {{measures}} FROM ({{clean_extract}})
),
cells AS (
    SELECT measure, is_incoming, sign(value) * floor(ln(1 + abs(value)) * 1000) AS bin
    FROM sides UNPIVOT (value FOR measure IN ({{measures}}))
    WHERE isfinite(value) AND period_begin <= (SELECT max(period_begin) FROM market_facts)
),
shares AS (
    SELECT measure, is_incoming,
           count_if(NOT is_incoming) OVER so_far / nullif(count_if(NOT is_incoming) OVER whole, 0) AS stored_share,
           count_if(is_incoming) OVER so_far / nullif(count_if(is_incoming) OVER whole, 0) AS incoming_share
    FROM cells
    WINDOW whole AS (PARTITION BY measure), so_far AS (PARTITION BY measure ORDER BY bin)
)
SELECT measure, count(*) FILTER (NOT is_incoming) AS stored_values, count(*) FILTER (is_incoming) AS incoming_values,
       max(abs(stored_share - incoming_share)) AS distance
FROM shares
GROUP BY measure
