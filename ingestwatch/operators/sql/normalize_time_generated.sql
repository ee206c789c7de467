WITH {records}
SELECT upload_id, record_index, stream_name,
  CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) = 'VARCHAR' THEN json_extract_string(record, '$.TimeGenerated') END AS time_text,
  CASE WHEN stream_name = 'app_counters' THEN coalesce((CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END), (CASE WHEN json_type(json_extract(record, '$.Time')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.Time')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.Time')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.Time')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.Time')), '%m/%d/%Y, %H:%M:%S') END)) ELSE (CASE WHEN json_type(json_extract(record, '$.TimeGenerated')) <> 'VARCHAR' THEN NULL WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?') THEN try_cast(replace(regexp_replace(trim(json_extract_string(record, '$.TimeGenerated')), 'Z$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(json_extract_string(record, '$.TimeGenerated')), '[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(json_extract_string(record, '$.TimeGenerated')), '%m/%d/%Y, %H:%M:%S') END) END AS time_generated
FROM records WHERE stream_name IN ('spark_metrics', 'app_counters')
