WITH {deliveries},
waiting AS (
  SELECT record_id, destination, (min(attempted_at) AT TIME ZONE 'UTC')::DATE AS date
  FROM tries GROUP BY ALL HAVING bool_and(status = 'failed'))
SELECT destination, date, count(DISTINCT record_id) AS waiting_records,
       count(DISTINCT batch_id) AS waiting_batches, max(attempted_at) AS last_attempt_at
FROM tries JOIN waiting USING (record_id, destination) GROUP BY destination, date
