WITH {reduced}
SELECT run_id, max(query_id) AS query_id,
       coalesce(sum(mt.cnt), 0)::BIGINT AS total_rows,
       count(mt.avg_value)::BIGINT AS num_batches,
       coalesce(avg(mt.avg_value), 0.0) AS overall_avg_value,
       sum(mt.cnt * mt.avg_value) FILTER (WHERE mt.avg_value IS NOT NULL)
         / nullif(sum(mt.cnt) FILTER (WHERE mt.avg_value IS NOT NULL), 0) AS weighted_avg_value
FROM measured GROUP BY run_id
