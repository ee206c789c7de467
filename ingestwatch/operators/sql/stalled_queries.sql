WITH {lifecycle}, activity AS (
  SELECT run_id, max("timestamp") AS last_report_at FROM query_progress GROUP BY run_id),
as_of AS (SELECT greatest((SELECT max("timestamp") FROM query_progress),
                          (SELECT max("timestamp") FROM query_events)) AS t),
open_runs AS (
  SELECT r.run_id, query_id, query_name,
         CASE WHEN last_report_at IS NULL OR started_at >= last_report_at THEN started_at
              ELSE last_report_at END AS last_activity
  FROM runs r LEFT JOIN activity a USING (run_id)
  WHERE started_at IS NOT NULL AND terminated_at IS NULL)
SELECT run_id, query_id, query_name, last_activity,
       (epoch_us((SELECT t FROM as_of)) - epoch_us(last_activity)) / 60e6 AS idle_minutes
FROM open_runs
WHERE epoch_us((SELECT t FROM as_of)) - epoch_us(last_activity) > 30 * 60e6
