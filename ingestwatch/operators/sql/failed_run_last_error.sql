WITH {lifecycle}, {logs},
ranked AS (
  SELECT r.run_id, r.query_id, r.decision, r.terminated_at, l.record_id, l.logger_name, l.message,
         l.exception.type AS exception_type,
         (epoch_us(r.terminated_at) - epoch_us(l."timestamp")) / 1e6 AS seconds_before,
         row_number() OVER (PARTITION BY r.run_id ORDER BY l."timestamp" DESC NULLS LAST, l.record_id DESC) AS place
  FROM runs r LEFT JOIN logs l
    ON l.query_id = r.query_id AND l.level_no >= 40 AND l."timestamp" <= r.terminated_at
  WHERE r.terminated_at IS NOT NULL AND r.exception IS NOT NULL)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
