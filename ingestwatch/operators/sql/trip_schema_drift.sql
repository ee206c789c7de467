WITH {trips}, keyed AS (
  SELECT file_name, file_modified, unnest(list_distinct(json_keys(obj))) AS field
  FROM parsed WHERE loaded AND NOT blank)
SELECT field, count(*)::BIGINT AS line_count, count(DISTINCT file_name)::BIGINT AS file_count,
       min(file_modified) AS first_file_modified
FROM keyed
WHERE field NOT IN ('trip_id', 'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime',
                    'passenger_count', 'trip_distance', 'RatecodeID', 'store_and_fwd_flag',
                    'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount', 'tip_amount',
                    'tolls_amount', 'total_amount')
GROUP BY field
