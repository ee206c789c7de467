WITH {logs}
SELECT logger_name, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS window_start, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE level_no >= 40)::BIGINT AS errors,
       count(*) FILTER (WHERE is_exception)::BIGINT AS exceptions,
       (count(*) FILTER (WHERE level_no >= 40)) / count(*) AS error_rate
FROM routed GROUP BY ALL
