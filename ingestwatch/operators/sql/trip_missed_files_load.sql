SELECT * FROM ({query:trip_batch_load}) t WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT unnest(files) AS file_name FROM ingest_attempts) a WHERE a.file_name = t.file_name)
