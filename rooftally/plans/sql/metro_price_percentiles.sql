SELECT parent_metro_region_metro_code AS metro_code, year(period_begin)::INT AS year, count(*) AS row_count,
       quantile_cont(median_ppsf, 0.10) AS p10, quantile_cont(median_ppsf, 0.25) AS p25,
       quantile_cont(median_ppsf, 0.50) AS p50, quantile_cont(median_ppsf, 0.75) AS p75,
       quantile_cont(median_ppsf, 0.90) AS p90
FROM market_facts
WHERE metro_code IS NOT NULL AND period_begin IS NOT NULL AND isfinite(median_ppsf) AND median_ppsf > 0
GROUP BY ALL
