WITH {logs},
pauses AS (
  SELECT logger_name, epoch_us(timestamp) AS seen,
         epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY logger_name ORDER BY timestamp) AS pause
  FROM logs)
SELECT logger_name, count(*) AS records, make_timestamp(max(seen)) AS last_seen,
       max(pause) / 1e6 AS longest_pause_seconds,
       ((SELECT max(seen) FROM pauses) - max(seen)) / 1e6 AS silent_seconds
FROM pauses GROUP BY logger_name HAVING (SELECT max(seen) FROM pauses) - max(seen) > max(pause)
