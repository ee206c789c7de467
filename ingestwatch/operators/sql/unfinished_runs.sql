WITH {lifecycle}, activity AS (
  SELECT run_id, max("timestamp") AS last_report_at, count(DISTINCT batch_id) AS reports
  FROM query_progress GROUP BY run_id)
SELECT r.run_id, query_id, query_name, started_at, last_report_at,
       coalesce(reports, 0)::BIGINT AS reports
FROM runs r LEFT JOIN activity a USING (run_id)
WHERE started_at IS NOT NULL AND terminated_at IS NULL
