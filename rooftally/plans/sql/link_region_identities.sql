WITH RECURSIVE names AS (
    SELECT DISTINCT table_id, state_code, parent_metro_region_metro_code AS metro,
           translate(trim(replace(city, ',', ''), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM ({{published}})
    WHERE table_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.table_id AS here, b.table_id AS there
    FROM names a JOIN names b USING (name, state_code, metro)
    WHERE name <> '' AND state_code <> '' AND metro <> ''
),
reach (table_id, here) AS (
    SELECT table_id, table_id FROM names
    UNION
    SELECT table_id, there FROM reach JOIN links USING (here)
)
SELECT table_id, min(here) AS region_key, count(*) AS linked_ids FROM reach GROUP BY table_id
