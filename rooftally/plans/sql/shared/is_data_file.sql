(starts_with(object_key, 'transformed-data/') AND ends_with(object_key, '.parquet'))
