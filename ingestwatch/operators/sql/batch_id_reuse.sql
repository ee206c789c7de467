WITH d AS (SELECT DISTINCT * FROM query_progress),
per_run AS (
  SELECT query_id, batch_id, run_id,
         bool_or(num_input_rows = 0 AND NOT coalesce(len(list_filter(observed_metrics, lambda m: m.name = 'metric')) > 0, false)) AS empty
  FROM d GROUP BY ALL)
SELECT query_id, batch_id, count(*)::BIGINT AS runs, list_sort(list(run_id)) AS run_ids,
       count(*) FILTER (WHERE empty)::BIGINT AS empty_reports
FROM per_run GROUP BY query_id, batch_id HAVING count(*) >= 2
