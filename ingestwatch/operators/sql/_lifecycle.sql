-- One row per run from its distinct start and end events.
events_d AS (SELECT DISTINCT * FROM query_events),
lifecycle AS (
  SELECT run_id, max(query_id) AS query_id,
         max(query_name) FILTER (WHERE event = 'started') AS query_name,
         min("timestamp") FILTER (WHERE event = 'started') AS started_at,
         max("timestamp") FILTER (WHERE event = 'terminated') AS terminated_at,
         max(exception) FILTER (WHERE event = 'terminated') AS exception,
         max(error_class) FILTER (WHERE event = 'terminated') AS error_class
  FROM events_d GROUP BY run_id
),
runs AS (
  SELECT *, CASE WHEN terminated_at IS NULL THEN 'running'
                 WHEN exception IS NOT NULL THEN 'failed' ELSE 'stopped' END AS status,
         CASE WHEN exception IS NULL THEN NULL
              WHEN contains(exception, '[USER_RAISED_EXCEPTION]')
                   AND contains(exception, 'UnknownFieldException') THEN 'retry'
              ELSE 'fatal' END AS decision
  FROM lifecycle
)
