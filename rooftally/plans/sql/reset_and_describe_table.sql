WITH counts AS (SELECT count(COLUMNS(*)) FROM (SELECT *, {{table_calendar}} FROM market_facts))
SELECT column_name AS col_name, col_position, data_type, filled_rows,
       (SELECT count(*) FROM market_facts) AS number_of_records
FROM counts UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
JOIN ({{warehouse_columns}}) USING (column_name)
