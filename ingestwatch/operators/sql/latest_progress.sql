SELECT query_id, run_id, query_name, batch_id, "timestamp", num_input_rows,
       processed_rows_per_second
FROM (SELECT *, row_number() OVER (PARTITION BY query_id
        ORDER BY "timestamp" DESC, batch_id DESC, received_at DESC) AS _pick
      FROM query_progress) WHERE _pick = 1
