WITH {trips}, per_file AS (
  SELECT file_name, max(file_modified) AS file_modified, max(tpep_pickup_datetime) AS max_pickup,
         count(*)::BIGINT AS rows
  FROM trips WHERE loaded GROUP BY file_name)
SELECT file_name, file_modified, max_pickup,
       (epoch_us(file_modified) - epoch_us(max_pickup)) / 3600e6 AS lateness_hours, rows
FROM per_file
WHERE max_pickup IS NOT NULL AND (epoch_us(file_modified) - epoch_us(max_pickup)) / 3600e6 > 24
