SELECT tile, label, {{headline_figures}}
FROM ({{finite_facts}}), LATERAL (VALUES
    ('total', NULL),
    ('year', year(period_begin)::VARCHAR),
    ('month', monthname(period_begin)),
    ('state', state),
    ('property_type', property_type),
    ('city', city || coalesce(', ' || state_code, ''))
) AS tiles (tile, label)
GROUP BY tile, label
UNION ALL BY NAME
SELECT 'total' AS tile, 0::BIGINT AS row_count WHERE NOT EXISTS (FROM market_facts)
