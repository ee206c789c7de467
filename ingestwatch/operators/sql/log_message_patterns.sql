WITH {logs}
SELECT regexp_replace(regexp_replace(message,
         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}', '<id>', 'g'),
         '[0-9]+', '<n>', 'g') AS pattern,
       count(*) AS records, count(*) FILTER (WHERE level_no >= 40) AS errors,
       count(DISTINCT logger_name) AS loggers, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM logs GROUP BY pattern
