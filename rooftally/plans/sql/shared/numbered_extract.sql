-- Common table expressions: the extract's rows with an id, and their single values.
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({{extract_text}})),
cells AS MATERIALIZED ({{extract_cells}})
