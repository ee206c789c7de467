"""Streams whose results must hold at any moment, on small rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ingestwatch.operators import progress
from ingestwatch.streaming import trips as trip_streams


def test_rows_lost_to_a_clock_that_went_back_fail_the_dedup(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([("f", 1, '{"trip_id": 1}')], "file_name string, line_number int, line string").select(
        "file_name", F.lit("2024-05-01").cast("timestamp").alias("file_modified"), "line_number", "line")
    lines.write.parquet(f"{scratch}/in")
    trip_streams.run_dedup(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint")
    # The second run takes the time an hour ago for now.
    lines.withColumn("line", F.lit('{"trip_id": 2}')).write.mode("append").parquet(f"{scratch}/in")
    real = F.current_timestamp
    monkeypatch.setattr(trip_streams.F, "current_timestamp", lambda: real() - F.expr("INTERVAL 1 HOUR"))
    with pytest.raises(RuntimeError, match="clock went back"):
        trip_streams.run_dedup(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint")


def test_a_batch_writes_only_the_hours_it_updates(spark, scratch):
    # Trips made up for the test: the second file adds to an hour of the first and has one without a fare.
    files = [[("2024-05-01 10:05:00", 2.5), ("2024-05-01 11:05:00", 1.0), ("2024-05-09 09:00:00", 4.0)],
             [("2024-05-01 10:59:59", 1.5), ("2024-04-01 00:00:00", None)]]
    for i, trips in enumerate(files):
        spark.createDataFrame([(f"f{i}", n, json.dumps({"tpep_pickup_datetime": at, "fare_amount": fare}))
                               for n, (at, fare) in enumerate(trips)], "file_name string, line_number int, line string"
                              ).withColumn("file_modified", F.lit("2024-05-10").cast("timestamp")
                                           ).write.mode("append").parquet(f"{scratch}/in")
        counts = trip_streams.run_hourly_counts(spark, f"{scratch}/in", f"{scratch}/hours", f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/hours").count() == 3 + 2
    assert {(f"{r.window_start:%m-%d %H}", r.trips, r.fare_total) for r in counts.collect()} == {
        ("05-01 10", 2, 4.0), ("05-01 11", 1, 1.0), ("05-09 09", 1, 4.0), ("04-01 00", 1, None)}


def test_latency_percentiles_and_dimensions_match_their_definition(spark, sf001):
    import math
    from collections import defaultdict

    reports = spark.read.parquet(f"{sf001}/query_progress.parquet")
    reduced = progress.reduce_reports(reports).collect()
    times = defaultdict(list)
    for r in reduced:
        if r.duration_ms and r.duration_ms.trigger_execution is not None:
            times[r.query_id].append(r.duration_ms.trigger_execution)
    for r in progress.batch_latency_percentiles(reports).collect():
        own = sorted(times[r.query_id])
        exact = [own[math.ceil(q * len(own)) - 1] for q in (0.5, 0.95, 0.99)]
        assert [v for v in r if isinstance(v, (int, float)) and not isinstance(v, bool)][-3:] == pytest.approx(exact, rel=0.05)
    measured = {(r.run_id, r.batch_id): r for r in reduced
                if any(m.name == "metric" for m in r.observed_metrics or [])}
    found = progress.batch_custom_dimensions(reports).collect()
    assert len(found) == len(measured)
    for r in found:
        payload = json.loads(next(v for v in r if isinstance(v, str) and "custom_dimensions" in v))["custom_dimensions"]
        assert payload["query_id"] == measured[r.run_id, r.batch_id].query_id
