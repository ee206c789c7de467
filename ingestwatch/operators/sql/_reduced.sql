-- Reports reduced to one per (run_id, batch_id): the one with a 'metric'
-- observation first, then the one received last.
reduced AS (
  SELECT * EXCLUDE (_pick) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, batch_id
      ORDER BY coalesce(len(list_filter(observed_metrics, lambda m: m.name = 'metric')) > 0, false) DESC,
               received_at DESC) AS _pick
    FROM query_progress) WHERE _pick = 1
),
measured AS (
  SELECT *, list_filter(observed_metrics, lambda m: m.name = 'metric')[1] AS mt FROM reduced
)
