WITH captures AS (SELECT DISTINCT * FROM query_progress),
delays AS (SELECT query_id, (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 AS d FROM captures)
SELECT query_id, count(*)::BIGINT AS captures, avg(d) AS avg_delay_seconds,
       max(d) AS max_delay_seconds, count(*) FILTER (WHERE d > 3600)::BIGINT AS late_captures
FROM delays GROUP BY query_id
