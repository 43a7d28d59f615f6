-- The rows that the inferred reading drops.
SELECT DISTINCT row_id FROM cells
WHERE text IS NULL OR is_nan AND column_name NOT IN (SELECT column_name FROM cells WHERE NOT (well_formed OR is_nan))
