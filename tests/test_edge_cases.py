"""Edge cases of the telemetry jobs on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ingestwatch.functions.text import sanitize_identifier
from ingestwatch.functions.time import parse_record_time, parse_trip_time
from ingestwatch.operators import logs, progress

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def report(run="r1", batch=0, cnt=None, avg=None, metric=True, query="q1", name="jobs",
           received=0, rows=None, sources=("src",), sink="sink", rate=10.0, trigger=100,
           when=None):
    observed = [("metric", cnt, avg)] if metric else []
    return (query, run, name, batch, when or T0 + dt.timedelta(minutes=batch),
            T0 + dt.timedelta(minutes=batch, seconds=received),
            rows if rows is not None else (cnt or 0), rate, rate,
            (1, 1, 1, 1, trigger, 1),
            [(s, "0", "1", rows if rows is not None else (cnt or 0)) for s in sources],
            (sink, -1) if sink else None, observed)


def event(run, kind, minute, query="q1", name="jobs", exception=None):
    return (query, run, name if kind == "started" else None, kind,
            T0 + dt.timedelta(minutes=minute), exception, None)


BATCHES = [report(batch=0, cnt=2, avg=1.0), report(batch=1, cnt=3, avg=10.0),
           report(batch=2, cnt=5, avg=100.0)]


def test_identifier_sanitising(spark):
    df = spark.createDataFrame([("a.b@é-1",), ("Trip Ingest",)], "name string")
    out = [r[0] for r in df.select(sanitize_identifier(F.col("name"), "_nytaxi")).collect()]
    assert out == ["a_b___1_nytaxi", "Trip_Ingest_nytaxi"]


@pytest.mark.parametrize("text,expected", [
    ("2024-05-01 10:00:00", dt.datetime(2024, 5, 1, 10)),
    ("2024-05-01T10:00:00.5", dt.datetime(2024, 5, 1, 10, 0, 0, 500000)),
    ("2024-05-01 10:00:00.123456", dt.datetime(2024, 5, 1, 10, 0, 0, 123456)),
    ("", None), ("yesterday", None), ("N/A", None), ("2024-02-30 10:00:00", None),
    ("2024-05-01 10:00:00Z", None), ("2024-05-01 10:00:00.1234567", None), (None, None),
])
def test_trip_time_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_trip_time(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("05/03/2024, 21:24:45", dt.datetime(2024, 5, 3, 21, 24, 45)),
    (" 2024-05-09T16:32:55Z ", dt.datetime(2024, 5, 9, 16, 32, 55)),
    ("2024-05-09T16:32:55.437878Z", dt.datetime(2024, 5, 9, 16, 32, 55, 437878)),
    ("2024-05-09 16:32:55", None), ("", None), ("n/a", None), ("02/30/2024, 10:00:00", None),
])
def test_record_time_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_record_time(F.col("t"))).first()[0] == expected


def test_routing_ignores_exception_info_without_exception(spark):
    rows = [(1, None, None), (2, None, ("ValueError", "bad", "at x")), (3, "audit", None),
            (4, None, (None, "no type", None))]
    df = spark.createDataFrame(
        rows, "record_id bigint, stream_name string, "
              "exception struct<type:string,message:string,stack:string>")
    out = {r.record_id: r.destination for r in logs.route_logs(df).collect()}
    assert out == {1: "traces", 2: "exceptions", 3: "audit", 4: "traces"}


def test_top_frame_of_stack(spark):
    # Stack text is made up for the test.
    stack = "Traceback:\n  File x\n\tat org.a.B.c(B.java:1)\n\tat org.d.E.f(E.java:2)"
    df = spark.createDataFrame([(stack,), ("no frames",), (None,)], "s string")
    out = [r[0] for r in df.select(logs.top_frame(F.col("s"))).collect()]
    assert out == ["org.a.B.c(B.java:1)", None, None]


def test_custom_dimensions_parsing(spark):
    messages = [
        (1, "{'custom_dimensions': {'avg_value': 1.5, 'query_name': 'a', 'query_id': 'x'}}"),
        (2, '  {"custom_dimensions": {"avg_value": None, "query_name": "b"}}  '),
        (3, "{'custom_dimensions': {'avg_value': 2}, 'other': 1}"),
        (4, "{'custom_dimensions': {'avg_value': [1, 2]}}"),
        (5, "custom_dimensions everywhere"),
        (6, "{'custom_dimensions': {'avg_value': 3, 'query_name': 'it\\'s'}}"),
    ]
    df = spark.createDataFrame([(i, "lg", m) for i, m in messages],
                               "record_id bigint, logger_name string, message string")
    out = {r.record_id: r for r in logs.custom_dimension_records(df).collect()}
    assert set(out) == {1, 2, 6}
    assert (out[1].avg_value, out[1].query_name, out[1].query_id) == (1.5, "a", "x")
    assert (out[2].avg_value, out[2].query_name, out[2].query_id) == (None, "b", None)
    assert out[6].query_name == "it's" and out[6].avg_value == 3.0


def test_only_whole_objects_and_fitting_kinds_load(spark):
    """Made-up lines: text or a second object after the first, values of the wrong kind."""
    from ingestwatch.operators.trips import trip_quarantine, trip_rows

    texts = ['{"trip_id":1,"store_and_fwd_flag":5,"fare_amount":"NaN","device":{"meter_id":"a"}}',
             '{"trip_id":2} trailing', '{"trip_id":3} {"trip_id":4}', '{"trip_id":5},{"trip_id":6}',
             '{"trip_id":7,"tpep_pickup_datetime":"2024-05-01 00:00:00\\n","store_and_fwd_flag":"{} 5"}']
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)],
                                  "file_name string, line_number int, line string")
    rows = {r.trip_id: r for r in trip_rows(lines).collect()}
    assert sorted(rows) == [1, 7]
    assert rows[1].store_and_fwd_flag is None and rows[1].fare_amount is None and rows[1].device.meter_id == "a"
    assert rows[7].tpep_pickup_datetime is None and rows[7].store_and_fwd_flag == "{} 5"
    assert trip_quarantine(lines).where("reason = 'malformed'").count() == 3
    numeric = spark.createDataFrame([("f", 1, '{"trip_id":1,"tpep_pickup_datetime":5}')], lines.schema)
    assert trip_rows(numeric, strict=True).first().tpep_pickup_datetime is None


def test_deep_fields_and_large_numbers_are_inferred(spark):
    from ingestwatch.operators.trips import trip_schema_inference

    texts = ['{"a":{"b":{"c":{"d":{"e":{"f":1}}}}},"n":12345678901234567890}', '{"n":1.5}']
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    assert {tuple(r) for r in trip_schema_inference(lines).collect()} == {("a.b.c.d.e.f", "bigint"), ("n", "double")}
