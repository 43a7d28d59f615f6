WITH shares AS (
    SELECT parent_metro_region_metro_code AS metro_code, year(period_begin)::INT AS year, property_type,
           sum(homes_sold) AS sold, sold / sum(sold) OVER (PARTITION BY metro_code, year) AS share
    FROM market_facts
    WHERE metro_code IS NOT NULL AND property_type IS NOT NULL AND period_begin IS NOT NULL AND {{has_sales}}
    GROUP BY metro_code, year, property_type
)
SELECT metro_code, year, property_type, sold AS homes_sold, share AS sales_share,
       (SELECT sum(if(earlier.property_type = now.property_type, earlier.share, 0))
        FROM shares AS earlier
        WHERE earlier.metro_code = now.metro_code AND earlier.year = now.year - 1) AS previous_share
FROM shares AS now
