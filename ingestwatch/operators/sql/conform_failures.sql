-- Present and failed values per declared column (written out from stream_columns).
WITH {records}
SELECT 'spark_metrics' AS stream_name, 'TimeGenerated' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) IS NULL OR json_type(json_extract(record, '$.TimeGenerated')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TimeGenerated')) = 'VARCHAR' THEN json_extract_string(record, '$.TimeGenerated') ELSE json_extract(record, '$.TimeGenerated')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) IS NULL OR json_type(json_extract(record, '$.TimeGenerated')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TimeGenerated')) = 'VARCHAR' THEN json_extract_string(record, '$.TimeGenerated') ELSE json_extract(record, '$.TimeGenerated')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'spark_metrics'
UNION ALL
SELECT 'spark_metrics' AS stream_name, 'Application' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'spark_metrics'
UNION ALL
SELECT 'spark_metrics' AS stream_name, 'LastRecordsCount' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.LastRecordsCount')) IS NULL OR json_type(json_extract(record, '$.LastRecordsCount')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.LastRecordsCount')) = 'VARCHAR' THEN json_extract_string(record, '$.LastRecordsCount') ELSE json_extract(record, '$.LastRecordsCount')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.LastRecordsCount')) IS NULL OR json_type(json_extract(record, '$.LastRecordsCount')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.LastRecordsCount')) = 'VARCHAR' THEN json_extract_string(record, '$.LastRecordsCount') ELSE json_extract(record, '$.LastRecordsCount')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.LastRecordsCount')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.LastRecordsCount')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.LastRecordsCount')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.LastRecordsCount')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.LastRecordsCount')) AS BIGINT) END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'spark_metrics'
UNION ALL
SELECT 'spark_metrics' AS stream_name, 'LastinputRowsPerSecond' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) IS NULL OR json_type(json_extract(record, '$.LastinputRowsPerSecond')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) = 'VARCHAR' THEN json_extract_string(record, '$.LastinputRowsPerSecond') ELSE json_extract(record, '$.LastinputRowsPerSecond')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) IS NULL OR json_type(json_extract(record, '$.LastinputRowsPerSecond')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) = 'VARCHAR' THEN json_extract_string(record, '$.LastinputRowsPerSecond') ELSE json_extract(record, '$.LastinputRowsPerSecond')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.LastinputRowsPerSecond')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.LastinputRowsPerSecond')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.LastinputRowsPerSecond')) AS BIGINT) END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'spark_metrics'
UNION ALL
SELECT 'spark_metrics' AS stream_name, 'RequiredClusterfeature' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'spark_metrics'
UNION ALL
SELECT 'app_counters' AS stream_name, 'TimeGenerated' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) IS NULL OR json_type(json_extract(record, '$.TimeGenerated')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TimeGenerated')) = 'VARCHAR' THEN json_extract_string(record, '$.TimeGenerated') ELSE json_extract(record, '$.TimeGenerated')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) IS NULL OR json_type(json_extract(record, '$.TimeGenerated')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TimeGenerated')) = 'VARCHAR' THEN json_extract_string(record, '$.TimeGenerated') ELSE json_extract(record, '$.TimeGenerated')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'app_counters'
UNION ALL
SELECT 'app_counters' AS stream_name, 'Time' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.Time')) IS NULL OR json_type(json_extract(record, '$.Time')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Time')) = 'VARCHAR' THEN json_extract_string(record, '$.Time') ELSE json_extract(record, '$.Time')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.Time')) IS NULL OR json_type(json_extract(record, '$.Time')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Time')) = 'VARCHAR' THEN json_extract_string(record, '$.Time') ELSE json_extract(record, '$.Time')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.Time')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.Time')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.Time')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.Time')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.Time')), '%m/%d/%Y, %H:%M:%S') END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'app_counters'
UNION ALL
SELECT 'app_counters' AS stream_name, 'Computer' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.Computer')) IS NULL OR json_type(json_extract(record, '$.Computer')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Computer')) = 'VARCHAR' THEN json_extract_string(record, '$.Computer') ELSE json_extract(record, '$.Computer')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.Computer')) IS NULL OR json_type(json_extract(record, '$.Computer')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Computer')) = 'VARCHAR' THEN json_extract_string(record, '$.Computer') ELSE json_extract(record, '$.Computer')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.Computer')) IS NULL OR json_type(json_extract(record, '$.Computer')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Computer')) = 'VARCHAR' THEN json_extract_string(record, '$.Computer') ELSE json_extract(record, '$.Computer')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'app_counters'
UNION ALL
SELECT 'app_counters' AS stream_name, 'InstanceName' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.InstanceName') ELSE json_extract(record, '$.AdditionalContext.InstanceName')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.InstanceName') ELSE json_extract(record, '$.AdditionalContext.InstanceName')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.InstanceName') ELSE json_extract(record, '$.AdditionalContext.InstanceName')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'app_counters'
UNION ALL
SELECT 'app_counters' AS stream_name, 'TimeZone' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.TimeZone') ELSE json_extract(record, '$.AdditionalContext.TimeZone')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.TimeZone') ELSE json_extract(record, '$.AdditionalContext.TimeZone')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.TimeZone') ELSE json_extract(record, '$.AdditionalContext.TimeZone')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'app_counters'
UNION ALL
SELECT 'app_counters' AS stream_name, 'Level' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.Level')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.Level') ELSE json_extract(record, '$.AdditionalContext.Level')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.Level')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.Level') ELSE json_extract(record, '$.AdditionalContext.Level')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.AdditionalContext.Level')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.AdditionalContext.Level')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.AdditionalContext.Level')) AS BIGINT) END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'app_counters'
UNION ALL
SELECT 'app_counters' AS stream_name, 'CounterName' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.CounterName') ELSE json_extract(record, '$.AdditionalContext.CounterName')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.CounterName') ELSE json_extract(record, '$.AdditionalContext.CounterName')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.CounterName') ELSE json_extract(record, '$.AdditionalContext.CounterName')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'app_counters'
UNION ALL
SELECT 'app_counters' AS stream_name, 'CounterValue' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.CounterValue')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.CounterValue') ELSE json_extract(record, '$.AdditionalContext.CounterValue')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.CounterValue')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.CounterValue') ELSE json_extract(record, '$.AdditionalContext.CounterValue')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(record, '$.AdditionalContext.CounterValue')::VARCHAR AS DOUBLE) WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.AdditionalContext.CounterValue')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(json_extract_string(record, '$.AdditionalContext.CounterValue')) AS DOUBLE) END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'app_counters'
UNION ALL
SELECT 'query_audit' AS stream_name, 'TotalInputRowsCount' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) IS NULL OR json_type(json_extract(record, '$.TotalInputRowsCount')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) = 'VARCHAR' THEN json_extract_string(record, '$.TotalInputRowsCount') ELSE json_extract(record, '$.TotalInputRowsCount')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) IS NULL OR json_type(json_extract(record, '$.TotalInputRowsCount')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) = 'VARCHAR' THEN json_extract_string(record, '$.TotalInputRowsCount') ELSE json_extract(record, '$.TotalInputRowsCount')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.TotalInputRowsCount')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.TotalInputRowsCount')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.TotalInputRowsCount')) AS BIGINT) END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'query_audit'
UNION ALL
SELECT 'query_audit' AS stream_name, 'ProcessedInputRowsPerSecond' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) IS NULL OR json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) = 'VARCHAR' THEN json_extract_string(record, '$.ProcessedInputRowsPerSecond') ELSE json_extract(record, '$.ProcessedInputRowsPerSecond')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) IS NULL OR json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) = 'VARCHAR' THEN json_extract_string(record, '$.ProcessedInputRowsPerSecond') ELSE json_extract(record, '$.ProcessedInputRowsPerSecond')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(record, '$.ProcessedInputRowsPerSecond')::VARCHAR AS DOUBLE) WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.ProcessedInputRowsPerSecond')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(json_extract_string(record, '$.ProcessedInputRowsPerSecond')) AS DOUBLE) END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'query_audit'
UNION ALL
SELECT 'query_audit' AS stream_name, 'InputSink' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.InputSink')) IS NULL OR json_type(json_extract(record, '$.InputSink')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSink')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSink') ELSE json_extract(record, '$.InputSink')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.InputSink')) IS NULL OR json_type(json_extract(record, '$.InputSink')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSink')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSink') ELSE json_extract(record, '$.InputSink')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.InputSink')) IS NULL OR json_type(json_extract(record, '$.InputSink')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSink')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSink') ELSE json_extract(record, '$.InputSink')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'query_audit'
UNION ALL
SELECT 'query_audit' AS stream_name, 'InputSources' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.InputSources')) IS NULL OR json_type(json_extract(record, '$.InputSources')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSources')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSources') ELSE json_extract(record, '$.InputSources')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.InputSources')) IS NULL OR json_type(json_extract(record, '$.InputSources')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSources')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSources') ELSE json_extract(record, '$.InputSources')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.InputSources')) IS NULL OR json_type(json_extract(record, '$.InputSources')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSources')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSources') ELSE json_extract(record, '$.InputSources')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'query_audit'
UNION ALL
SELECT 'query_audit' AS stream_name, 'TimeGenerated' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) IS NULL OR json_type(json_extract(record, '$.TimeGenerated')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TimeGenerated')) = 'VARCHAR' THEN json_extract_string(record, '$.TimeGenerated') ELSE json_extract(record, '$.TimeGenerated')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) IS NULL OR json_type(json_extract(record, '$.TimeGenerated')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TimeGenerated')) = 'VARCHAR' THEN json_extract_string(record, '$.TimeGenerated') ELSE json_extract(record, '$.TimeGenerated')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'query_audit'
UNION ALL
SELECT 'query_audit' AS stream_name, 'Application' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'query_audit'
UNION ALL
SELECT 'query_audit' AS stream_name, 'RequiredClusterfeature' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'query_audit'
UNION ALL
SELECT 'query_audit' AS stream_name, 'JobId' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.JobId')) IS NULL OR json_type(json_extract(record, '$.JobId')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobId')) = 'VARCHAR' THEN json_extract_string(record, '$.JobId') ELSE json_extract(record, '$.JobId')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.JobId')) IS NULL OR json_type(json_extract(record, '$.JobId')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobId')) = 'VARCHAR' THEN json_extract_string(record, '$.JobId') ELSE json_extract(record, '$.JobId')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.JobId')) IS NULL OR json_type(json_extract(record, '$.JobId')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobId')) = 'VARCHAR' THEN json_extract_string(record, '$.JobId') ELSE json_extract(record, '$.JobId')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'query_audit'
UNION ALL
SELECT 'query_audit' AS stream_name, 'JobName' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.JobName')) IS NULL OR json_type(json_extract(record, '$.JobName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobName')) = 'VARCHAR' THEN json_extract_string(record, '$.JobName') ELSE json_extract(record, '$.JobName')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.JobName')) IS NULL OR json_type(json_extract(record, '$.JobName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobName')) = 'VARCHAR' THEN json_extract_string(record, '$.JobName') ELSE json_extract(record, '$.JobName')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.JobName')) IS NULL OR json_type(json_extract(record, '$.JobName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobName')) = 'VARCHAR' THEN json_extract_string(record, '$.JobName') ELSE json_extract(record, '$.JobName')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'query_audit'
UNION ALL
SELECT 'query_audit' AS stream_name, 'CurrentTableName' AS column_name, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.CurrentTableName')) IS NULL OR json_type(json_extract(record, '$.CurrentTableName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.CurrentTableName')) = 'VARCHAR' THEN json_extract_string(record, '$.CurrentTableName') ELSE json_extract(record, '$.CurrentTableName')::VARCHAR END) IS NOT NULL)::BIGINT AS present, count(*) FILTER (WHERE (CASE WHEN json_type(json_extract(record, '$.CurrentTableName')) IS NULL OR json_type(json_extract(record, '$.CurrentTableName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.CurrentTableName')) = 'VARCHAR' THEN json_extract_string(record, '$.CurrentTableName') ELSE json_extract(record, '$.CurrentTableName')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.CurrentTableName')) IS NULL OR json_type(json_extract(record, '$.CurrentTableName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.CurrentTableName')) = 'VARCHAR' THEN json_extract_string(record, '$.CurrentTableName') ELSE json_extract(record, '$.CurrentTableName')::VARCHAR END) IS NULL)::BIGINT AS failed FROM records WHERE stream_name = 'query_audit'
