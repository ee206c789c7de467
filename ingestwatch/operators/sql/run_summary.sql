WITH {lifecycle}, {reduced}, totals AS (
  SELECT run_id, coalesce(sum(mt.cnt), 0) AS total_rows, count(mt.avg_value) AS num_batches,
         coalesce(avg(mt.avg_value), 0.0) AS overall_avg_value,
         sum(mt.cnt * mt.avg_value) FILTER (WHERE mt.avg_value IS NOT NULL)
           / nullif(sum(mt.cnt) FILTER (WHERE mt.avg_value IS NOT NULL), 0) AS weighted_avg_value
  FROM measured GROUP BY run_id)
SELECT r.run_id, query_id, query_name,
       coalesce(total_rows, 0)::BIGINT AS total_rows,
       coalesce(num_batches, 0)::BIGINT AS num_batches,
       coalesce(overall_avg_value, 0.0) AS overall_avg_value, weighted_avg_value,
       (epoch_us(terminated_at) - epoch_us(started_at)) / 1e6 AS total_time_taken
FROM runs r LEFT JOIN totals t USING (run_id)
WHERE terminated_at IS NOT NULL
