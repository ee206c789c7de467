WITH {records}
SELECT upload_id, stream_name, received_at, record_index, record::VARCHAR AS record FROM records
