SELECT query_id, count(*)::BIGINT AS captured,
       count(DISTINCT (run_id, batch_id))::BIGINT AS reports,
       (count(*) - count(DISTINCT (run_id, batch_id)))::BIGINT AS repeated,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM query_progress) d
                    WHERE d.query_id = q.query_id))::BIGINT AS identical_repeats
FROM query_progress q GROUP BY query_id
