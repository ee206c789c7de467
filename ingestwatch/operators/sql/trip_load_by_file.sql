WITH {trips},
checked AS (
  SELECT file_name, loaded, loaded AND (
      (json_type(CASE WHEN loaded THEN line END::JSON, '$."tpep_pickup_datetime"') = 'VARCHAR' AND tpep_pickup_datetime IS NULL)
      IS TRUE OR
      (json_type(CASE WHEN loaded THEN line END::JSON, '$."tpep_dropoff_datetime"') = 'VARCHAR' AND tpep_dropoff_datetime IS NULL)
      IS TRUE) AS bad
  FROM trips),
files AS (
  SELECT file_name, count(*) FILTER (WHERE loaded) AS n, count(*) FILTER (WHERE bad) AS bad_rows
  FROM checked GROUP BY file_name)
SELECT file_name, CASE WHEN bad_rows = 0 THEN 'success' ELSE 'error' END AS ingest_status,
       CASE WHEN bad_rows = 0 THEN 20 ELSE 40 END AS level_no,
       CASE WHEN bad_rows = 0 THEN n ELSE 0 END AS loaded_rows, bad_rows
FROM files
