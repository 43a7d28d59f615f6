WITH used AS (FROM market_facts WHERE table_id IS NOT NULL AND period_begin IS NOT NULL),
votes AS (
    SELECT table_id, attribute, value, period_begin, count(*) AS votes
    FROM used UNPIVOT (value FOR attribute IN (city, state, state_code, parent_metro_region_metro_code))
    GROUP BY ALL
),
labels AS (
    PIVOT votes ON attribute IN ('city', 'state', 'state_code', 'parent_metro_region_metro_code')
    USING first(value ORDER BY period_begin DESC, votes DESC, value)
    GROUP BY table_id
),
regions AS (
    SELECT table_id, count(DISTINCT city) AS city_spellings, min(period_begin) AS first_period,
           max(period_begin) AS last_period, count(*) AS fact_rows
    FROM used
    GROUP BY table_id
)
FROM regions LEFT JOIN labels USING (table_id)
