SELECT * EXCLUDE (incoming),
       CASE WHEN NOT incoming THEN 'kept'
            WHEN bool_and(incoming) OVER observation THEN 'inserted'
            ELSE 'updated' END AS action
FROM ({{published}})
WHERE {{is_versioned}}
WINDOW observation AS (PARTITION BY table_id, property_type_id, period_begin)
QUALIFY row_number() OVER (observation ORDER BY last_updated DESC, incoming, {{greatest_row_first}}) = 1
