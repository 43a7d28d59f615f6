-- The picked values that do not convert, and the records that are no JSON object.
SELECT object_key, row_no, column_name, data_type AS expected_type, text AS bad_value
FROM picked
WHERE text IS NOT NULL AND NOT CASE data_type
    WHEN 'int' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL
    WHEN 'bigint' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
    WHEN 'double' THEN regexp_full_match(text, {{decimal}} || '|NaN')
    WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
    WHEN 'timestamp_ntz' THEN {{is_timestamp}}
    ELSE true
END
UNION ALL
SELECT object_key, row_no, '*', 'object', NULL FROM records WHERE NOT readable
