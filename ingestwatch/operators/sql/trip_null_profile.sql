WITH {trips}, loaded_rows AS (SELECT * FROM trips WHERE loaded), counts AS (
SELECT 'trip_id' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'VendorID' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE VendorID IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'tpep_pickup_datetime' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'tpep_dropoff_datetime' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'passenger_count' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE passenger_count IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'trip_distance' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE trip_distance IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'RatecodeID' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE RatecodeID IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'store_and_fwd_flag' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE store_and_fwd_flag IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'PULocationID' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE PULocationID IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'DOLocationID' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE DOLocationID IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'payment_type' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE payment_type IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'fare_amount' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE fare_amount IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'tip_amount' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE tip_amount IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'tolls_amount' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE tolls_amount IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'total_amount' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE total_amount IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'congestion_surcharge' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE congestion_surcharge IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'airport_fee' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE airport_fee IS NULL)::BIGINT AS nulls FROM loaded_rows
UNION ALL
SELECT 'device' AS field, count(*)::BIGINT AS rows, count(*) FILTER (WHERE device IS NULL)::BIGINT AS nulls FROM loaded_rows)
SELECT field, rows, nulls, CASE WHEN rows = 0 THEN 0.0 ELSE nulls / rows END AS null_fraction FROM counts
