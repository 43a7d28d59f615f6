SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM market_extract
