WITH {trips}, marked AS (
  SELECT *, blank OR NOT loaded OR trip_id IS NULL OR tpep_pickup_datetime IS NULL
            OR tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime < tpep_pickup_datetime
            OR fare_amount < 0 AS quarantined
  FROM trips),
per_day AS (
  SELECT (file_modified AT TIME ZONE 'UTC')::DATE AS arrival_date,
         count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE loaded)::BIGINT AS loaded_rows,
         count(*) FILTER (WHERE coalesce(quarantined, false))::BIGINT AS quarantined_lines
  FROM marked GROUP BY ALL),
firsts AS (
  SELECT (file_modified AT TIME ZONE 'UTC')::DATE AS arrival_date FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY file_modified, file_name, line_number) AS _first
    FROM trips WHERE loaded AND trip_id IS NOT NULL) WHERE _first = 1),
new_ids AS (SELECT arrival_date, count(*)::BIGINT AS new_trip_ids FROM firsts GROUP BY ALL)
SELECT arrival_date, files, lines, loaded_rows, quarantined_lines,
       coalesce(new_trip_ids, 0)::BIGINT AS new_trip_ids
FROM per_day LEFT JOIN new_ids USING (arrival_date)
