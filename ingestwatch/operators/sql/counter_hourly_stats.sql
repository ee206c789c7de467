WITH counters AS ({query:counter_flatten_load})
SELECT CounterName, date_trunc('hour', TimeGenerated) AS window_start, count(*)::BIGINT AS samples,
       min(CounterValue) AS min_value, max(CounterValue) AS max_value, avg(CounterValue) AS avg_value
FROM counters
WHERE CounterName IS NOT NULL AND TimeGenerated IS NOT NULL AND CounterValue IS NOT NULL
GROUP BY ALL
