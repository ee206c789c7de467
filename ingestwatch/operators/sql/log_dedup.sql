SELECT DISTINCT ON (record_id) * FROM log_records
