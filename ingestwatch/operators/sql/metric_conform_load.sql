-- Records of 'spark_metrics' fitted to its declared columns (written out from stream_columns).
WITH {records}
SELECT upload_id, record_index,
  (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END) AS TimeGenerated,
  (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) AS Application,
  (CASE WHEN json_type(json_extract(record, '$.LastRecordsCount')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.LastRecordsCount')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.LastRecordsCount')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.LastRecordsCount')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.LastRecordsCount')) AS BIGINT) END) AS LastRecordsCount,
  (CASE WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.LastinputRowsPerSecond')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.LastinputRowsPerSecond')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.LastinputRowsPerSecond')) AS BIGINT) END) AS LastinputRowsPerSecond,
  (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) AS RequiredClusterfeature,
  list_filter([CASE WHEN (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) IS NULL OR json_type(json_extract(record, '$.TimeGenerated')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TimeGenerated')) = 'VARCHAR' THEN json_extract_string(record, '$.TimeGenerated') ELSE json_extract(record, '$.TimeGenerated')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END) IS NULL THEN 'TimeGenerated' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.Application')) IS NULL OR json_type(json_extract(record, '$.Application')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Application')) = 'VARCHAR' THEN json_extract_string(record, '$.Application') ELSE json_extract(record, '$.Application')::VARCHAR END) IS NULL THEN 'Application' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.LastRecordsCount')) IS NULL OR json_type(json_extract(record, '$.LastRecordsCount')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.LastRecordsCount')) = 'VARCHAR' THEN json_extract_string(record, '$.LastRecordsCount') ELSE json_extract(record, '$.LastRecordsCount')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.LastRecordsCount')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.LastRecordsCount')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.LastRecordsCount')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.LastRecordsCount')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.LastRecordsCount')) AS BIGINT) END) IS NULL THEN 'LastRecordsCount' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) IS NULL OR json_type(json_extract(record, '$.LastinputRowsPerSecond')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) = 'VARCHAR' THEN json_extract_string(record, '$.LastinputRowsPerSecond') ELSE json_extract(record, '$.LastinputRowsPerSecond')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.LastinputRowsPerSecond')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.LastinputRowsPerSecond')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.LastinputRowsPerSecond')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.LastinputRowsPerSecond')) AS BIGINT) END) IS NULL THEN 'LastinputRowsPerSecond' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) IS NULL OR json_type(json_extract(record, '$.RequiredClusterfeature')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.RequiredClusterfeature')) = 'VARCHAR' THEN json_extract_string(record, '$.RequiredClusterfeature') ELSE json_extract(record, '$.RequiredClusterfeature')::VARCHAR END) IS NULL THEN 'RequiredClusterfeature' END], lambda x: x IS NOT NULL) AS failed_casts
FROM records WHERE stream_name = 'spark_metrics'
