-- Log records, one row per record id, with their destination.
logs AS (SELECT DISTINCT ON (record_id) * FROM log_records),
routed AS (
  SELECT *, CASE WHEN stream_name IS NOT NULL THEN stream_name
                 WHEN exception IS NOT NULL AND exception.type IS NOT NULL THEN 'exceptions'
                 ELSE 'traces' END AS destination,
         exception IS NOT NULL AND exception.type IS NOT NULL AS is_exception
  FROM logs
)
