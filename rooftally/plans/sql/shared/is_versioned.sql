({{is_observation}} AND last_updated IS NOT NULL)
