WITH {logs}
SELECT record_id, destination FROM routed
