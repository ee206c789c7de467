WITH {trips}
SELECT file_name, max(file_modified) AS file_modified, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND NOT loaded)::BIGINT AS malformed_lines,
       count(*) FILTER (WHERE loaded)::BIGINT AS loaded_rows,
       count(*) FILTER (WHERE loaded AND tpep_pickup_datetime IS NULL)::BIGINT AS null_pickup_rows,
       count(*) FILTER (WHERE loaded AND tpep_dropoff_datetime IS NULL)::BIGINT AS null_dropoff_rows
FROM trips GROUP BY file_name
