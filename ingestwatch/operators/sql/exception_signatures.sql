WITH {logs}, framed AS (
  SELECT *, trim(regexp_replace(
           list_filter(string_split(exception.stack, chr(10)),
                       lambda l: starts_with(regexp_replace(l, '^\s+', ''), 'at '))[1],
           '^\s*at ', '')) AS top_frame
  FROM routed WHERE is_exception)
SELECT exception.type AS exception_type, top_frame, count(*)::BIGINT AS records,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT logger_name)::BIGINT AS loggers
FROM framed GROUP BY ALL
