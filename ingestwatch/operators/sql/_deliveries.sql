-- Every record of every batch with each attempt to send that batch.
tries AS (
  SELECT DISTINCT r.record_id, r.batch_id, s.destination, s.status, s.attempted_at
  FROM delivery_records r JOIN delivery_status s USING (batch_id)
  WHERE s.status IN ('sent', 'failed'))
