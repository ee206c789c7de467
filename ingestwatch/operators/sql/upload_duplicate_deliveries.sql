WITH per_upload AS (SELECT stream_name, upload_id, count(*) AS n FROM metric_uploads GROUP BY ALL)
SELECT stream_name, sum(n)::BIGINT AS calls, count(*)::BIGINT AS uploads,
       count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_uploads,
       (sum(n) - count(*))::BIGINT AS extra_deliveries
FROM per_upload GROUP BY stream_name
