WITH {deliveries},
exported AS ({query:log_export}),
outcome AS (
  SELECT e.record_id, e.destination, e.date, count(t.batch_id) AS tried,
         count(DISTINCT t.batch_id) FILTER (WHERE t.status = 'sent') AS sent
  FROM exported e LEFT JOIN tries t ON t.record_id = e.record_id AND t.destination = e.destination
  GROUP BY ALL)
SELECT destination, date, count(*) AS due, count(*) FILTER (WHERE sent > 0) AS delivered,
       count(*) FILTER (WHERE sent = 0 AND tried > 0) AS waiting,
       count(*) FILTER (WHERE tried = 0) AS untried,
       count(*) FILTER (WHERE sent > 1) AS repeated
FROM outcome GROUP BY destination, date
