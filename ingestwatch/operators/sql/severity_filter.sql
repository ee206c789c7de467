SELECT record_id, "timestamp", logger_name, level_no, message FROM log_records WHERE level_no >= 20
