WITH {{numbered_extract}},
missing AS (
    SELECT row_id, column_name, col_position, count(*) OVER (PARTITION BY row_id) AS in_row
    FROM cells
    WHERE text IS NULL OR data_type = 'double' AND text = 'NaN'
),
companions AS (
    SELECT a.column_name, b.column_name AS usual_companion
    FROM missing a JOIN missing b ON a.row_id = b.row_id AND a.column_name <> b.column_name
    GROUP BY a.column_name, b.column_name, b.col_position
    QUALIFY row_number() OVER (PARTITION BY a.column_name ORDER BY count(*) DESC, b.col_position) = 1
)
SELECT column_name, count(row_id) AS missing_rows, count(*) FILTER (in_row = 1) AS sole_cause_rows,
       count(row_id) / (SELECT nullif(count(*), 0) FROM numbered) AS missing_share, usual_companion
FROM ({{warehouse_columns}}) core LEFT JOIN missing USING (column_name) LEFT JOIN companions USING (column_name)
WHERE core.col_position <= 24
GROUP BY column_name, usual_companion
