-- The records of the files without a fault, in the table's types.
FROM ({{typed_records}}) ANTI JOIN ({{staged_faults}}) USING (object_key)
