WITH missed AS (
  SELECT DISTINCT query_id, batch_id, committed_at FROM checkpoint_commits c
  WHERE NOT EXISTS (SELECT 1 FROM query_progress p WHERE p.query_id = c.query_id AND p.batch_id = c.batch_id
                    AND p.timestamp <= c.committed_at AND c.committed_at <= p.received_at)),
numbered AS (SELECT *, batch_id - dense_rank() OVER (PARTITION BY query_id ORDER BY batch_id) AS gap FROM missed)
SELECT query_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       max(batch_id) - min(batch_id) + 1 AS missed_batches,
       min(committed_at) AS first_committed_at, max(committed_at) AS last_committed_at
FROM numbered GROUP BY query_id, gap
