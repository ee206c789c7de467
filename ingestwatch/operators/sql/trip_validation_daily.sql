WITH {trips}
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime)::BIGINT AS dropoff_before_pickup,
       count(*) FILTER (WHERE fare_amount < 0)::BIGINT AS negative_fare,
       count(*) FILTER (WHERE trip_distance = 0)::BIGINT AS zero_distance,
       count(*) FILTER (WHERE passenger_count IS NULL)::BIGINT AS missing_passenger_count,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL)::BIGINT AS null_dropoff
FROM trips WHERE loaded GROUP BY ALL
