SELECT grouping(state_code, property_type, year)::INT AS rolled_up, state_code, property_type, year,
       count(DISTINCT table_id) AS regions, {{headline_figures}}
FROM (SELECT *, year(period_begin)::INT AS year FROM ({{finite_facts}}))
GROUP BY CUBE (state_code, property_type, year)
HAVING count(*) > 0
