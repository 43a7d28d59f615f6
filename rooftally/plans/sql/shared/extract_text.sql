-- The extract's core columns as text that is never empty.
SELECT nullif(COLUMNS(lambda name: name NOT LIKE 'extra%')::VARCHAR, '') FROM market_extract
