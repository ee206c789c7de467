WITH {logs}, labelled AS (
  SELECT *, CASE level_no WHEN 10 THEN 'DEBUG' WHEN 20 THEN 'INFO' WHEN 30 THEN 'WARNING'
                          WHEN 40 THEN 'ERROR' WHEN 50 THEN 'CRITICAL'
                          ELSE 'LEVEL_' || level_no END AS level,
         upper(trim(level_name)) AS written
  FROM routed)
SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS date, level, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE NOT (written = level OR (level = 'WARNING' AND written = 'WARN')
             OR (level_no NOT IN (10, 20, 30, 40, 50) AND written = 'LEVEL ' || level_no)))::BIGINT
         AS mismatched_names
FROM labelled GROUP BY ALL
