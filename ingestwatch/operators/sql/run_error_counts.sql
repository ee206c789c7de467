WITH {lifecycle}, logs AS (SELECT DISTINCT ON (record_id) * FROM log_records),
started AS (SELECT * FROM runs WHERE started_at IS NOT NULL),
matched AS (
  SELECT s.run_id, l.level_no, l.exception.type AS etype
  FROM started s JOIN logs l ON l.query_id = s.query_id AND l."timestamp" >= s.started_at
   AND (s.terminated_at IS NULL OR l."timestamp" <= s.terminated_at))
SELECT s.run_id, s.query_id, count(m.run_id)::BIGINT AS records,
       count(*) FILTER (WHERE m.level_no >= 40)::BIGINT AS errors,
       count(m.etype)::BIGINT AS exceptions
FROM started s LEFT JOIN matched m USING (run_id) GROUP BY s.run_id, s.query_id
