-- Sums, for each stretch between neighbouring starts and ends of a day, the time in which any run was up.
WITH {lifecycle},
spans AS (
  SELECT run_id, query_id, epoch_us(started_at) AS a, epoch_us(coalesce(terminated_at, last_report)) AS b
  FROM runs LEFT JOIN (SELECT run_id, max("timestamp") AS last_report FROM query_progress GROUP BY run_id)
    USING (run_id)),
cut AS (
  SELECT run_id, query_id, d, greatest(a, d * 86400000000) AS a, least(b, (d + 1) * 86400000000) AS b
  FROM (SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS d FROM spans WHERE a < b)),
edges AS (SELECT query_id, d, a AS t FROM cut UNION SELECT query_id, d, b FROM cut),
stretches AS (SELECT *, lead(t) OVER (PARTITION BY query_id, d ORDER BY t) AS u FROM edges),
up AS (
  SELECT query_id, d, sum(u - t) AS micros FROM stretches s
  WHERE EXISTS (SELECT 1 FROM cut c WHERE c.query_id = s.query_id AND c.d = s.d AND c.a <= s.t AND c.b >= s.u)
  GROUP BY query_id, d)
SELECT query_id, DATE '1970-01-01' + d::INTEGER AS date, micros / 1e6 AS up_seconds,
       micros / 86400e6 AS uptime, runs
FROM up JOIN (SELECT query_id, d, count(DISTINCT run_id) AS runs FROM cut GROUP BY query_id, d) USING (query_id, d)
