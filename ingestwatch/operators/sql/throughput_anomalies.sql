WITH {reduced}, rated AS (SELECT * FROM reduced WHERE processed_rows_per_second IS NOT NULL),
stats AS (SELECT query_id, count(*) AS n, avg(processed_rows_per_second) AS mean_rate,
                 stddev_pop(processed_rows_per_second) AS stddev_rate FROM rated GROUP BY query_id)
SELECT r.query_id, run_id, batch_id, processed_rows_per_second, mean_rate, stddev_rate,
       (processed_rows_per_second - mean_rate) / stddev_rate AS z
FROM rated r JOIN stats s USING (query_id)
WHERE n >= 2 AND stddev_rate > 0 AND abs((processed_rows_per_second - mean_rate) / stddev_rate) > 3
