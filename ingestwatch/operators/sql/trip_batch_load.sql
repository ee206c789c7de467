WITH {trips}
SELECT file_name, line_number, trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, congestion_surcharge, airport_fee, device FROM trips WHERE loaded
