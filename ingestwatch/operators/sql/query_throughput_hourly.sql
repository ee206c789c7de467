WITH {reduced}
SELECT query_id, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS window_start, count(*)::BIGINT AS batches,
       sum(num_input_rows)::BIGINT AS input_rows,
       avg(processed_rows_per_second) AS avg_processed_rows_per_second,
       max(duration_ms.trigger_execution) AS max_trigger_ms
FROM reduced GROUP BY ALL
