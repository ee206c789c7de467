WITH {lifecycle}
SELECT query_name, (terminated_at AT TIME ZONE 'UTC')::DATE AS date,
       count(*)::BIGINT AS finished_runs, count(exception)::BIGINT AS failed_runs,
       count(*) FILTER (WHERE decision = 'retry')::BIGINT AS retry_runs,
       count(*) FILTER (WHERE decision = 'fatal')::BIGINT AS fatal_runs
FROM runs WHERE terminated_at IS NOT NULL GROUP BY ALL
