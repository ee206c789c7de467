WITH {reduced}
SELECT query_id, run_id, query_name, batch_id, "timestamp", num_input_rows,
       processed_rows_per_second, duration_ms.trigger_execution AS trigger_ms,
       sources[1].description AS source_description, sink.description AS sink_description,
       mt.cnt AS metric_cnt, mt.avg_value AS metric_avg_value
FROM measured
