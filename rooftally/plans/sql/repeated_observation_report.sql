WITH valued AS (
    SELECT *, count(DISTINCT measures) OVER (
        PARTITION BY table_id, property_type_id, period_begin, last_updated
    ) AS sets_in_publication
    FROM (SELECT *, row(*{{measures}}) AS measures FROM ({{published}}))
    WHERE {{is_versioned}}
)
SELECT table_id, property_type_id, period_begin, count(*) AS row_count,
       count(DISTINCT last_updated) AS publications, count(DISTINCT measures) AS value_sets,
       CASE WHEN max(sets_in_publication) > 1 THEN 'conflict'
            WHEN value_sets > 1 THEN 'revised'
            WHEN publications > 1 THEN 'resent'
            ELSE 'copy' END AS kind
FROM valued
GROUP BY table_id, property_type_id, period_begin
HAVING count(*) > 1
