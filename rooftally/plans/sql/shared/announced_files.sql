-- The data files that a Put notice names.
SELECT object_key FROM stage_notices WHERE event_name = 'Put' AND {{is_data_file}}
