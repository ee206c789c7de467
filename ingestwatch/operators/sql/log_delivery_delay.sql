WITH {deliveries},
exported AS ({query:log_export}),
arrived AS (SELECT record_id, destination, min(attempted_at) AS sent_at FROM tries WHERE status = 'sent' GROUP BY ALL),
delays AS (SELECT destination, date, (epoch_us(sent_at) - epoch_us(timestamp)) / 1e6 AS delay
           FROM exported JOIN arrived USING (record_id, destination))
SELECT destination, date, count(*) AS delivered, avg(delay) AS mean_delay_seconds,
       quantile_disc(delay, 0.95) AS p95_delay_seconds, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 3600) AS late_records
FROM delays GROUP BY destination, date
