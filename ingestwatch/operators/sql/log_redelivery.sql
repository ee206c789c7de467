WITH {deliveries},
exported AS ({query:log_export})
SELECT * FROM exported e WHERE NOT EXISTS (
  SELECT 1 FROM tries t
  WHERE t.record_id = e.record_id AND t.destination = e.destination AND t.status = 'sent')
