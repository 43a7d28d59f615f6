WITH prices AS (SELECT {{month_and_price}}),
falls AS (
    SELECT table_id, property_type_id, month AS trough_month,
           max(price) OVER (PARTITION BY table_id, property_type_id ORDER BY month) AS peak_price,
           price / peak_price AS ratio
    FROM prices
),
troughs AS (
    FROM falls
    WHERE ratio < 1
    QUALIFY row_number() OVER (PARTITION BY table_id, property_type_id ORDER BY ratio, trough_month) = 1
)
SELECT table_id, property_type_id, peak_price, trough_month, coalesce(ratio, 1) AS trough_ratio,
       max(month) FILTER (month <= trough_month AND price = peak_price) AS peak_month,
       min(month) FILTER (month > trough_month AND price >= peak_price) AS recovery_month
FROM prices LEFT JOIN troughs USING (table_id, property_type_id)
GROUP BY ALL
