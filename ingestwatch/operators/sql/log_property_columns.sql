WITH {logs}
SELECT record_id,
       list_filter(properties, lambda p: p.key = 'notebook_name')[-1].value AS notebook_name,
       list_filter(properties, lambda p: p.key = 'ingest_status')[-1].value AS ingest_status,
       list_filter(properties, lambda p: p.key = 'level')[-1].value AS level,
       list_filter(properties, lambda p: p.key = 'read_files_error')[-1].value AS read_files_error,
       list_filter(properties, lambda p: p.key = 'display_error')[-1].value AS display_error,
       list_filter(properties, lambda p: p.key = 'cell_name')[-1].value AS cell_name
FROM routed
