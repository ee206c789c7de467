-- Records of 'query_audit' fitted to its declared columns (written out from stream_columns).
WITH {records}
SELECT upload_id, record_index,
  (CASE WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.TotalInputRowsCount')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.TotalInputRowsCount')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.TotalInputRowsCount')) AS BIGINT) END) AS TotalInputRowsCount,
  (CASE WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(record, '$.ProcessedInputRowsPerSecond')::VARCHAR AS DOUBLE) WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.ProcessedInputRowsPerSecond')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(json_extract_string(record, '$.ProcessedInputRowsPerSecond')) AS DOUBLE) END) AS ProcessedInputRowsPerSecond,
  (CASE WHEN json_type(json_extract(record, '$.InputSink')) IS NULL OR json_type(json_extract(record, '$.InputSink')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSink')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSink') ELSE json_extract(record, '$.InputSink')::VARCHAR END) AS InputSink,
  (CASE WHEN json_type(json_extract(record, '$.InputSources')) IS NULL OR json_type(json_extract(record, '$.InputSources')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSources')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSources') ELSE json_extract(record, '$.InputSources')::VARCHAR END) AS InputSources,
  (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END) AS TimeGenerated,
  (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) AS Application,
  (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) AS RequiredClusterfeature,
  (CASE WHEN json_type(json_extract(record, '$.JobId')) IS NULL OR json_type(json_extract(record, '$.JobId')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobId')) = 'VARCHAR' THEN json_extract_string(record, '$.JobId') ELSE json_extract(record, '$.JobId')::VARCHAR END) AS JobId,
  (CASE WHEN json_type(json_extract(record, '$.JobName')) IS NULL OR json_type(json_extract(record, '$.JobName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobName')) = 'VARCHAR' THEN json_extract_string(record, '$.JobName') ELSE json_extract(record, '$.JobName')::VARCHAR END) AS JobName,
  (CASE WHEN json_type(json_extract(record, '$.CurrentTableName')) IS NULL OR json_type(json_extract(record, '$.CurrentTableName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.CurrentTableName')) = 'VARCHAR' THEN json_extract_string(record, '$.CurrentTableName') ELSE json_extract(record, '$.CurrentTableName')::VARCHAR END) AS CurrentTableName,
  list_filter([CASE WHEN (CASE WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) IS NULL OR json_type(json_extract(record, '$.TotalInputRowsCount')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) = 'VARCHAR' THEN json_extract_string(record, '$.TotalInputRowsCount') ELSE json_extract(record, '$.TotalInputRowsCount')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.TotalInputRowsCount')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.TotalInputRowsCount')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.TotalInputRowsCount')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.TotalInputRowsCount')) AS BIGINT) END) IS NULL THEN 'TotalInputRowsCount' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) IS NULL OR json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) = 'VARCHAR' THEN json_extract_string(record, '$.ProcessedInputRowsPerSecond') ELSE json_extract(record, '$.ProcessedInputRowsPerSecond')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(record, '$.ProcessedInputRowsPerSecond')::VARCHAR AS DOUBLE) WHEN json_type(json_extract(record, '$.ProcessedInputRowsPerSecond')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.ProcessedInputRowsPerSecond')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(json_extract_string(record, '$.ProcessedInputRowsPerSecond')) AS DOUBLE) END) IS NULL THEN 'ProcessedInputRowsPerSecond' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.InputSink')) IS NULL OR json_type(json_extract(record, '$.InputSink')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSink')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSink') ELSE json_extract(record, '$.InputSink')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.InputSink')) IS NULL OR json_type(json_extract(record, '$.InputSink')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSink')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSink') ELSE json_extract(record, '$.InputSink')::VARCHAR END) IS NULL THEN 'InputSink' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.InputSources')) IS NULL OR json_type(json_extract(record, '$.InputSources')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSources')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSources') ELSE json_extract(record, '$.InputSources')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.InputSources')) IS NULL OR json_type(json_extract(record, '$.InputSources')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.InputSources')) = 'VARCHAR' THEN json_extract_string(record, '$.InputSources') ELSE json_extract(record, '$.InputSources')::VARCHAR END) IS NULL THEN 'InputSources' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) IS NULL OR json_type(json_extract(record, '$.TimeGenerated')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TimeGenerated')) = 'VARCHAR' THEN json_extract_string(record, '$.TimeGenerated') ELSE json_extract(record, '$.TimeGenerated')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END) IS NULL THEN 'TimeGenerated' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) IS NULL THEN 'Application' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) IS NULL THEN 'RequiredClusterfeature' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.JobId')) IS NULL OR json_type(json_extract(record, '$.JobId')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobId')) = 'VARCHAR' THEN json_extract_string(record, '$.JobId') ELSE json_extract(record, '$.JobId')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.JobId')) IS NULL OR json_type(json_extract(record, '$.JobId')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobId')) = 'VARCHAR' THEN json_extract_string(record, '$.JobId') ELSE json_extract(record, '$.JobId')::VARCHAR END) IS NULL THEN 'JobId' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.JobName')) IS NULL OR json_type(json_extract(record, '$.JobName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobName')) = 'VARCHAR' THEN json_extract_string(record, '$.JobName') ELSE json_extract(record, '$.JobName')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.JobName')) IS NULL OR json_type(json_extract(record, '$.JobName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.JobName')) = 'VARCHAR' THEN json_extract_string(record, '$.JobName') ELSE json_extract(record, '$.JobName')::VARCHAR END) IS NULL THEN 'JobName' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.CurrentTableName')) IS NULL OR json_type(json_extract(record, '$.CurrentTableName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.CurrentTableName')) = 'VARCHAR' THEN json_extract_string(record, '$.CurrentTableName') ELSE json_extract(record, '$.CurrentTableName')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.CurrentTableName')) IS NULL OR json_type(json_extract(record, '$.CurrentTableName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.CurrentTableName')) = 'VARCHAR' THEN json_extract_string(record, '$.CurrentTableName') ELSE json_extract(record, '$.CurrentTableName')::VARCHAR END) IS NULL THEN 'CurrentTableName' END], lambda x: x IS NOT NULL) AS failed_casts
FROM records WHERE stream_name = 'query_audit'
