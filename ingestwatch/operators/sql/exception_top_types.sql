WITH {logs}, counts AS (
  SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS date, exception.type AS exception_type,
         count(*)::BIGINT AS records
  FROM routed WHERE is_exception GROUP BY ALL)
SELECT date, rank, exception_type, records FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY records DESC, exception_type)::INTEGER AS rank
  FROM counts) WHERE rank <= 5
