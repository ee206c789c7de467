WITH {reduced}, events_d AS (SELECT DISTINCT * FROM query_events),
seen AS (SELECT query_id, run_id, "timestamp" FROM reduced
         UNION ALL SELECT query_id, run_id, "timestamp" FROM events_d),
activity AS (SELECT query_id, count(DISTINCT run_id) AS runs, min("timestamp") AS first_seen,
                    max("timestamp") AS last_seen FROM seen GROUP BY query_id),
start_names AS (SELECT query_id, arg_max(query_name, "timestamp") AS start_name
                FROM events_d WHERE event = 'started' GROUP BY query_id),
report_stats AS (SELECT query_id, arg_max(query_name, ("timestamp", batch_id, received_at)) AS report_name,
                        count(*) AS batches, sum(num_input_rows) AS input_rows
                 FROM reduced GROUP BY query_id)
SELECT a.query_id, coalesce(start_name, report_name) AS query_name, runs::BIGINT AS runs,
       first_seen, last_seen, coalesce(batches, 0)::BIGINT AS batches,
       coalesce(input_rows, 0)::BIGINT AS input_rows
FROM activity a LEFT JOIN start_names USING (query_id) LEFT JOIN report_stats USING (query_id)
