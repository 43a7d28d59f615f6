WITH means AS (
    SELECT table_id, property_type_id, avg(median_dom) AS f1, avg(months_of_supply) AS f2,
           avg(avg_sale_to_list) AS f3, avg(ln(median_sale_price)) AS f4
    FROM market_facts
    WHERE table_id IS NOT NULL AND property_type_id IS NOT NULL AND {{has_price}}
      AND isfinite(median_dom) AND isfinite(months_of_supply) AND isfinite(avg_sale_to_list)
    GROUP BY ALL
),
markets AS (
    SELECT table_id, property_type_id,
           coalesce((COLUMNS('^f') - avg(COLUMNS('^f')) OVER ()) / nullif(stddev_pop(COLUMNS('^f')) OVER (), 0), 0)
    FROM means
)
SELECT a.table_id, property_type_id, b.table_id AS other_table_id,
       list_distance([a.f1, a.f2, a.f3, a.f4], [b.f1, b.f2, b.f3, b.f4]) AS distance,
       row_number() OVER (PARTITION BY a.table_id, property_type_id ORDER BY distance, b.table_id)::INT
           AS neighbour_rank
FROM markets a JOIN markets b USING (property_type_id)
WHERE a.table_id <> b.table_id
QUALIFY neighbour_rank <= 5
