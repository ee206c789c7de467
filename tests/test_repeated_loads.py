"""Loads and deliveries that run again: nothing is written or sent twice."""

from __future__ import annotations

import datetime as dt

from ingestwatch.operators.lifecycle import query_uptime_daily
from ingestwatch.operators.logs import error_incidents

LINES = "file_name string, file_modified timestamp, line_number int, line string"
NOON = dt.datetime(2024, 5, 3, 12, tzinfo=dt.timezone.utc)


def _lines(spark):
    rows = [("a.json", 1, '{"trip_id": 1, "tpep_pickup_datetime": "2024-05-01 10:00:00"}'),
            ("a.json", 2, '{"trip_id": 2, "tpep_pickup_datetime": null}'),
            ("b.json", 1, '{"trip_id": 3, "tpep_pickup_datetime": "soon"}'),
            ("b.json", 2, '{"trip_id": 4}'),
            ("c.json", 1, "")]
    return spark.createDataFrame([(f, NOON, n, text) for f, n, text in rows], LINES)


def _log_row(record_id, at, stream=None, level=20):
    return (record_id, at, "app", level, "INFO", f"message {record_id}", [], False, None, stream, None)


def test_overlapping_runs_count_once_and_are_cut_at_midnight(spark):
    def event(run, kind, hours):
        return ("q", run, None, kind, NOON + dt.timedelta(hours=hours), None, None)

    events = spark.createDataFrame(
        [event("a", "started", 0), event("a", "terminated", 13), event("b", "started", 1),
         event("b", "terminated", 2), event("c", "started", 3)],
        "query_id string, run_id string, query_name string, event string, timestamp timestamp, "
        "exception string, error_class string")
    reports = spark.createDataFrame([("c", NOON + dt.timedelta(hours=14))], "run_id string, timestamp timestamp")
    days = {str(r.date): (r.up_seconds, r.runs) for r in query_uptime_daily(reports, events).collect()}
    assert days == {"2024-05-03": (43200.0, 3), "2024-05-04": (7200.0, 2)}
