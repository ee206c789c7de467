WITH {reduced},
attempts AS (SELECT DISTINCT ON (record_id) * FROM ingest_attempts),
totals AS (
  SELECT run_id, sum(num_input_rows) AS input_rows, coalesce(sum(mt.cnt), 0) AS measured_rows
  FROM measured GROUP BY run_id),
read AS (
  SELECT ingest_id, sum(input_rows) AS input_rows, sum(measured_rows) AS measured_rows
  FROM (SELECT DISTINCT ingest_id, run_id FROM attempts) JOIN totals USING (run_id) GROUP BY ingest_id),
listed AS (
  SELECT ingest_id, count(DISTINCT file) AS files
  FROM (SELECT ingest_id, unnest(files) AS file FROM attempts) GROUP BY ingest_id),
summary AS (
  SELECT ingest_id, last(query_id ORDER BY logged_at, record_id) AS query_id,
         last(status ORDER BY logged_at, record_id) AS last_status, max(logged_at) AS last_logged_at,
         count(*) AS attempts, count(*) FILTER (WHERE status = 'retry') AS restarts,
         count(DISTINCT schema_version) AS schema_versions
  FROM attempts GROUP BY ingest_id)
SELECT s.ingest_id, query_id, last_status, last_logged_at, attempts, restarts,
       coalesce(files, 0) AS files, schema_versions,
       coalesce(input_rows, 0)::BIGINT AS input_rows, coalesce(measured_rows, 0)::BIGINT AS measured_rows
FROM summary s LEFT JOIN read r ON r.ingest_id IS NOT DISTINCT FROM s.ingest_id
LEFT JOIN listed l ON l.ingest_id IS NOT DISTINCT FROM s.ingest_id
