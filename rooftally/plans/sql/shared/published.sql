SELECT *, false AS incoming FROM market_facts UNION ALL SELECT *, true FROM market_updates
