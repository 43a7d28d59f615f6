-- One row per extract row and core column.
SELECT *, data_type = 'double' AND coalesce(trim(text, ' ') = 'NaN', false) AS is_nan,
       CASE data_type
           WHEN 'double' THEN regexp_full_match(trim(text, ' '), {{decimal}})
           WHEN 'int' THEN regexp_full_match(text, ' *[+-]?\d+ *') AND try_cast(text AS INT) IS NOT NULL
           ELSE true
       END AS well_formed
FROM numbered UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
JOIN ({{warehouse_columns}}) USING (column_name)
