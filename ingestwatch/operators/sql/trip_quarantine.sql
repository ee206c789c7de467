WITH {trips}
SELECT file_name, line_number, reason, line FROM (
  SELECT *, CASE WHEN blank THEN 'blank' WHEN NOT loaded THEN 'malformed'
                 WHEN trip_id IS NULL THEN 'missing_trip_id'
                 WHEN tpep_pickup_datetime IS NULL THEN 'bad_pickup'
                 WHEN tpep_dropoff_datetime IS NULL THEN 'bad_dropoff'
                 WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
                 WHEN fare_amount < 0 THEN 'negative_fare' END AS reason
  FROM trips) WHERE reason IS NOT NULL
