WITH metrics AS ({query:metric_conform_load})
SELECT Application, TimeGenerated::DATE AS date, count(*)::BIGINT AS records,
       sum(LastRecordsCount)::BIGINT AS last_records_total,
       max(LastinputRowsPerSecond) AS max_input_rate, avg(LastinputRowsPerSecond) AS avg_input_rate
FROM metrics WHERE Application IS NOT NULL AND TimeGenerated IS NOT NULL GROUP BY ALL
