WITH {lifecycle}
SELECT run_id, query_id, error_class, decision FROM runs
WHERE terminated_at IS NOT NULL AND exception IS NOT NULL
