-- Records of 'app_counters' fitted to its declared columns (written out from stream_columns).
WITH {records}
SELECT upload_id, record_index,
  coalesce((CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END), (CASE WHEN json_type(json_extract(record, '$.Time')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.Time')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.Time')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.Time')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.Time')), '%m/%d/%Y, %H:%M:%S') END)) AS TimeGenerated,
  (CASE WHEN json_type(json_extract(record, '$.Time')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.Time')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.Time')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.Time')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.Time')), '%m/%d/%Y, %H:%M:%S') END) AS Time,
  (CASE WHEN json_type(json_extract(record, '$.Computer')) IS NULL OR json_type(json_extract(record, '$.Computer')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Computer')) = 'VARCHAR' THEN json_extract_string(record, '$.Computer') ELSE json_extract(record, '$.Computer')::VARCHAR END) AS Computer,
  (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.InstanceName') ELSE json_extract(record, '$.AdditionalContext.InstanceName')::VARCHAR END) AS InstanceName,
  (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.TimeZone') ELSE json_extract(record, '$.AdditionalContext.TimeZone')::VARCHAR END) AS TimeZone,
  (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.AdditionalContext.Level')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.AdditionalContext.Level')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.AdditionalContext.Level')) AS BIGINT) END) AS Level,
  (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.CounterName') ELSE json_extract(record, '$.AdditionalContext.CounterName')::VARCHAR END) AS CounterName,
  (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(record, '$.AdditionalContext.CounterValue')::VARCHAR AS DOUBLE) WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.AdditionalContext.CounterValue')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(json_extract_string(record, '$.AdditionalContext.CounterValue')) AS DOUBLE) END) AS CounterValue,
  list_filter([CASE WHEN (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) IS NULL OR json_type(json_extract(record, '$.TimeGenerated')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.TimeGenerated')) = 'VARCHAR' THEN json_extract_string(record, '$.TimeGenerated') ELSE json_extract(record, '$.TimeGenerated')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END) IS NULL THEN 'TimeGenerated' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.Time')) IS NULL OR json_type(json_extract(record, '$.Time')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Time')) = 'VARCHAR' THEN json_extract_string(record, '$.Time') ELSE json_extract(record, '$.Time')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.Time')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.Time')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.Time')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.Time')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.Time')), '%m/%d/%Y, %H:%M:%S') END) IS NULL THEN 'Time' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.Computer')) IS NULL OR json_type(json_extract(record, '$.Computer')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Computer')) = 'VARCHAR' THEN json_extract_string(record, '$.Computer') ELSE json_extract(record, '$.Computer')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.Computer')) IS NULL OR json_type(json_extract(record, '$.Computer')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.Computer')) = 'VARCHAR' THEN json_extract_string(record, '$.Computer') ELSE json_extract(record, '$.Computer')::VARCHAR END) IS NULL THEN 'Computer' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.InstanceName') ELSE json_extract(record, '$.AdditionalContext.InstanceName')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.InstanceName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.InstanceName') ELSE json_extract(record, '$.AdditionalContext.InstanceName')::VARCHAR END) IS NULL THEN 'InstanceName' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.TimeZone') ELSE json_extract(record, '$.AdditionalContext.TimeZone')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.TimeZone')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.TimeZone') ELSE json_extract(record, '$.AdditionalContext.TimeZone')::VARCHAR END) IS NULL THEN 'TimeZone' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.Level')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.Level') ELSE json_extract(record, '$.AdditionalContext.Level')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(record, '$.AdditionalContext.Level')::VARCHAR AS BIGINT) WHEN json_type(json_extract(record, '$.AdditionalContext.Level')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.AdditionalContext.Level')), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(record, '$.AdditionalContext.Level')) AS BIGINT) END) IS NULL THEN 'Level' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.CounterName') ELSE json_extract(record, '$.AdditionalContext.CounterName')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.CounterName')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.CounterName') ELSE json_extract(record, '$.AdditionalContext.CounterName')::VARCHAR END) IS NULL THEN 'CounterName' END, CASE WHEN (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) IS NULL OR json_type(json_extract(record, '$.AdditionalContext.CounterValue')) = 'NULL' THEN NULL WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) = 'VARCHAR' THEN json_extract_string(record, '$.AdditionalContext.CounterValue') ELSE json_extract(record, '$.AdditionalContext.CounterValue')::VARCHAR END) IS NOT NULL AND (CASE WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(record, '$.AdditionalContext.CounterValue')::VARCHAR AS DOUBLE) WHEN json_type(json_extract(record, '$.AdditionalContext.CounterValue')) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(record, '$.AdditionalContext.CounterValue')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(json_extract_string(record, '$.AdditionalContext.CounterValue')) AS DOUBLE) END) IS NULL THEN 'CounterValue' END], lambda x: x IS NOT NULL) AS failed_casts
FROM records WHERE stream_name = 'app_counters'
