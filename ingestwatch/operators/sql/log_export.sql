WITH {logs}
SELECT record_id, destination, ("timestamp" AT TIME ZONE 'UTC')::DATE AS date, "timestamp",
       logger_name, level_no, message,
       CASE WHEN is_exception THEN exception.type END AS exception_type,
       CASE WHEN is_exception THEN exception.message END AS exception_message
FROM routed WHERE level_no >= 20
