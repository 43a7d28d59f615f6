WITH records AS (
    SELECT object_key, object_key > min(object_key) OVER (PARTITION BY payload) AS is_repeat
    FROM stage_records
    WHERE {{is_data_file}}
)
SELECT object_key, count(*) AS row_count, count(*) FILTER (is_repeat) AS repeated_rows, bool_and(is_repeat) AS redundant
FROM records
GROUP BY object_key
