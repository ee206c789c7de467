WITH {reduced}, s AS (
  SELECT query_id, ("timestamp" AT TIME ZONE 'UTC')::DATE AS date, unnest(sources) AS src FROM reduced)
SELECT src.description AS source_description, date, count(*)::BIGINT AS batches,
       coalesce(sum(src.num_input_rows), 0)::BIGINT AS input_rows,
       count(DISTINCT query_id)::BIGINT AS queries
FROM s GROUP BY ALL
