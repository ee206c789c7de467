-- Upload calls without repeats, split into their JSON-object records.
calls AS (SELECT DISTINCT ON (upload_id) * FROM metric_uploads),
arrays AS (
  SELECT *, json_array_length(body)::BIGINT AS n FROM calls
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
elements AS (
  SELECT upload_id, stream_name, received_at, i::INTEGER AS record_index,
         json_extract(body, '$[' || i || ']') AS record
  FROM arrays, range(n) AS t(i)),
records AS (SELECT * FROM elements WHERE json_type(record) = 'OBJECT')
