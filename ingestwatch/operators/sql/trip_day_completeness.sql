WITH first_copies AS ({query:trip_dedup}),
arrivals AS (
  SELECT t.tpep_pickup_datetime::DATE AS pickup_date, f.file_modified AS arrival
  FROM first_copies t JOIN (SELECT DISTINCT file_name, file_modified FROM trip_lines) f USING (file_name)
  WHERE t.tpep_pickup_datetime IS NOT NULL),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY pickup_date ORDER BY arrival) AS arrived,
         count(*) OVER (PARTITION BY pickup_date) AS trips FROM arrivals)
SELECT pickup_date, count(*) AS trips, min(arrival) AS first_arrival,
       min(arrival) FILTER (WHERE arrived * 100 >= trips * 99) AS complete_at, max(arrival) AS last_arrival,
       (epoch_us(min(arrival) FILTER (WHERE arrived * 100 >= trips * 99))
        - epoch_us((pickup_date + 1)::TIMESTAMP)) / 3.6e9 AS delay_hours
FROM counted GROUP BY pickup_date
