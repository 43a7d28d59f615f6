(table_id IS NOT NULL AND property_type_id IS NOT NULL AND period_begin IS NOT NULL)
