WITH {reduced}, events_d AS (SELECT DISTINCT * FROM query_events),
names AS (SELECT run_id, arg_max(query_name, "timestamp") AS name
          FROM events_d WHERE event = 'started' GROUP BY run_id)
SELECT e.run_id, event AS kind, NULL::BIGINT AS batch_id, "timestamp" AS event_time,
       coalesce(n.name, 'None') || ' [' || query_id || '] ' || event AS message
FROM events_d e LEFT JOIN names n USING (run_id)
WHERE event IN ('started', 'terminated')
UNION ALL
SELECT run_id, 'progress', batch_id, "timestamp", mt.cnt::VARCHAR || ' rows were processed'
FROM measured WHERE mt IS NOT NULL
