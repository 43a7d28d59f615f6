WITH {{numbered_extract}},
drops (reading, column_count, dropped_rows) AS (
    SELECT 'raw', 58, 0
    UNION ALL SELECT 'text', 28, count(DISTINCT row_id) FROM cells WHERE text IS NULL
    UNION ALL SELECT 'inferred', 28, count(*) FROM ({{inferred_drops}})
    UNION ALL SELECT 'typed', 28, count(DISTINCT row_id) FROM cells WHERE text IS NULL OR NOT well_formed
)
SELECT *, (SELECT count(*) FROM numbered) - dropped_rows AS row_count FROM drops
