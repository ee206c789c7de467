WITH {lifecycle}, first_reports AS (
  SELECT run_id, min("timestamp") AS first_report FROM query_progress GROUP BY run_id),
chained AS (
  SELECT r.*, coalesce(started_at, first_report) AS start_time
  FROM runs r LEFT JOIN first_reports USING (run_id)
  WHERE coalesce(started_at, first_report) IS NOT NULL)
SELECT run_id, query_id,
       row_number() OVER w::INTEGER AS attempt, start_time,
       lag(run_id) OVER w AS prev_run_id,
       lag(CASE WHEN status = 'failed' THEN decision ELSE status END) OVER w AS prev_status,
       (epoch_us(start_time) - epoch_us(lag(terminated_at) OVER w)) / 1e6 AS gap_seconds
FROM chained
WINDOW w AS (PARTITION BY query_id ORDER BY start_time, run_id)
