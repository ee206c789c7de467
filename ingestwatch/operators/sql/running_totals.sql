WITH {reduced}
SELECT run_id, batch_id,
       coalesce(sum(mt.cnt) OVER w, 0)::BIGINT AS total_rows,
       count(mt.avg_value) OVER w::BIGINT AS num_batches,
       coalesce(avg(mt.avg_value) OVER w, 0.0) AS overall_avg_value
FROM measured WHERE mt IS NOT NULL
WINDOW w AS (PARTITION BY run_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
