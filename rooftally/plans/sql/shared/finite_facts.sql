-- The warehouse's rows, with NaN and infinite measures turned into null.
SELECT COLUMNS('period|_id$|city|state|^property_type$|metro|last_updated'),
       if(isfinite({{measures}}), {{measures}}, NULL)
FROM market_facts
