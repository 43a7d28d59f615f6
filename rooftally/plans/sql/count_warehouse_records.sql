SELECT count(*) AS number_of_records FROM market_facts
