"""Landed lines and upload bodies that hold more, less or other than one JSON value.

All lines, bodies and fields here are made up for the tests.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ingestwatch.operators import logs, trips
from ingestwatch.plans import trips as trip_jobs

#: Line, and the trip_id, store_and_fwd_flag and fare_amount of its row; None if it gives no row.
LINES = [
    ('{"trip_id": 1, "store_and_fwd_flag": "N", "fare_amount": 2}', (1, "N", 2.0)),
    ('  {"trip_id": 2}  ', (2, None, None)),
    ('{"trip_id": 3}]', None),
    ('{"trip_id": 4}] junk', None),
    ('{"trip_id": 5}}', None),
    ('{"trip_id": 6}, {"trip_id": 7}', None),
    ('{"trip_id": 8}, "x": 1', None),
    ('{"trip_id": 9', None),
    ("{'trip_id': 10}", None),
    ("[]", None), ("7", None), ('"text"', None), ("null", None), ("", None), ("  ", None),
    ("{}", (None, None, None)),
    ('{"trip_id": 11, "store_and_fwd_flag": 5, "fare_amount": "NaN"}', (11, None, None)),
    ('{"trip_id": 12, "store_and_fwd_flag": "N", "x": {"store_and_fwd_flag": 1}}', (12, "N", None)),
    ('{"trip_id": "13", "store_and_fwd_flag": "}] x", "fare_amount": 1.5}', (None, "}] x", 1.5)),
    ('{"trip_id": 14, "store_and_fwd_flag": {"a": 1, "a": 2}}', (14, None, None)),
]


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [(f"f{i % 3}", i, line) for i, (line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_number int, line string").withColumn(
        "file_modified", F.lit("2024-05-01").cast("timestamp"))


def test_repeated_keys_and_large_fractions_are_inferred(spark):
    rows = ['{"k": 1, "d": {"a": 1, "a": 2}}', '{"f": 20000000000000000000.0, "i": 20000000000000000000}',
            '{"odd: DECIMAL(3,1)": [{"x": 1}], "b`": {"c": 1.0}, "e": {}}', '{"k": 2}]']
    lines = spark.createDataFrame([("f", i, row) for i, row in enumerate(rows)],
                                  "file_name string, line_number int, line string")
    assert {tuple(r) for r in trips.trip_schema_inference(lines).collect()} == {
        ("k", "bigint"), ("d.a", "bigint"), ("f", "double"), ("i", "string"), ("odd: DECIMAL(3,1)", "string"),
        ("b`.c", "double")}


def test_rescued_values_complete_the_loaded_row(spark, sf001, odd_lines):
    extra = spark.createDataFrame([("g", i, line) for i, line in enumerate([
        '{"trip_id": 1, "device": {"meter_id": "m", "firmware": 3}}', '{"device": {"meter_id": "m", "firmware": null}}',
        '{"device": {"meter_id": "m", "more": 1}}', '{"device": 5, "Trip_id": 6, "tpep_pickup_datetime": ""}'])],
        "file_name string, line_number int, line string")
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet").select("file_name", "line_number", "line").union(
        odd_lines.where("line_number < 19").select("file_name", "line_number", "line")).union(extra)
    rows = {(r.file_name, r.line_number): r.asDict(recursive=True) for r in trips.trip_rows(lines).collect()}
    expected = defaultdict(int)
    for r in lines.collect():
        row = rows.get((r.file_name, r.line_number))
        for key, value in (json.loads(r.line) if row else {}).items():
            held = row.get(key) if key in trips.TRIP_FIELD_NAMES else None
            if key == "device" and held is not None:
                held = all(held.get(k) is not None for k, v in value.items() if v is not None) or None
            if value is not None and held is None:
                reason = "not_converted" if key in trips.TRIP_FIELD_NAMES else "undeclared"
                expected[r.file_name, r.line_number, key, reason, json.dumps(value, sort_keys=True)] += 1
    found = defaultdict(int)
    for r in trips.trip_rescued_values(lines).collect():
        found[(*tuple(r)[:4], json.dumps(json.loads(r.value), sort_keys=True))] += 1
    assert found == expected and len(expected) > 10


def test_a_huge_number_in_a_log_message_is_null(spark):
    message = "{'custom_dimensions': {'avg_value': 1" + "0" * 400 + ", 'query_name': 'q'}}"
    columns = "record_id long, logger_name string, message string"
    rows = logs.custom_dimension_records(spark.createDataFrame([(1, "a", message)], columns)).collect()
    assert [tuple(r) for r in rows] == [(1, "a", None, "q", None)]


def test_level_names_are_trimmed_of_all_white_space(spark):
    from ingestwatch.functions.text import level_name_agrees

    rows = spark.createDataFrame([("INFO\t", 20), ("\n warn ", 30), ("INFO", 30)], "name string, no int")
    assert [r[0] for r in rows.select(level_name_agrees(F.col("name"), F.col("no"))).collect()] == [True, True, False]


def test_schema_is_inferred_from_stored_summaries(spark, sf001, scratch):
    first = trip_jobs.trip_schema_inference(spark, sf001, f"{scratch}/schema")
    again = trip_jobs.trip_schema_inference(spark, sf001, f"{scratch}/schema")
    assert sorted(first.collect()) == sorted(again.collect())
    assert spark.read.json(f"{scratch}/schema").count() == 2
