WITH {lifecycle}
SELECT run_id, query_id, started_at, terminated_at,
       (epoch_us(terminated_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM runs
