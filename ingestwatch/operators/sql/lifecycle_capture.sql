WITH {lifecycle}
SELECT run_id, query_id, query_name, started_at, terminated_at, exception, error_class, status
FROM runs
