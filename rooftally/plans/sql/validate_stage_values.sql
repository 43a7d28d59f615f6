WITH {{staged_fields}}, picked AS ({{picked_by_name}})
FROM ({{staged_faults}})
