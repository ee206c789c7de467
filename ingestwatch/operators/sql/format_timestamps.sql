SELECT DISTINCT run_id, batch_id, "timestamp",
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%d-%m %H:%M:%S.%f') AS ydm_text,
       strftime("timestamp" AT TIME ZONE 'UTC', '%m/%d/%Y, %H:%M:%S') AS mdy_text
FROM query_progress
