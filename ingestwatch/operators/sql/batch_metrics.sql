WITH {reduced}
SELECT query_id, run_id, batch_id, "timestamp", mt.cnt AS cnt, mt.avg_value AS avg_value
FROM measured WHERE mt IS NOT NULL
