WITH {logs},
errors AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER w <= INTERVAL 6 HOUR, false) AS follows
  FROM logs WHERE level_no >= 40 WINDOW w AS (PARTITION BY logger_name ORDER BY "timestamp", record_id)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT follows) OVER (
    PARTITION BY logger_name ORDER BY "timestamp", record_id ROWS UNBOUNDED PRECEDING) AS incident FROM errors)
SELECT logger_name, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS errors,
       coalesce(list_sort(list(DISTINCT exception.type) FILTER (WHERE exception.type IS NOT NULL)), []) AS exception_types
FROM numbered GROUP BY logger_name, incident
