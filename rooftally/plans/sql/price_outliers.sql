WITH prices AS (SELECT {{month_and_price}}),
medians AS (
    SELECT table_id, property_type_id, median(price) AS series_median FROM prices GROUP BY ALL HAVING count(*) >= 12
),
deviations AS (
    SELECT table_id, property_type_id, series_median, median(abs(price - series_median)) AS series_mad
    FROM prices JOIN medians USING (table_id, property_type_id)
    GROUP BY ALL
)
SELECT *, (price - series_median) / series_mad AS score
FROM prices JOIN deviations USING (table_id, property_type_id)
WHERE series_mad > 0 AND abs(price - series_median) > 6 * series_mad
