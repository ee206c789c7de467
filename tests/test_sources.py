"""Readers, casts and the rate stream."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.errors import AnalysisException

from ingestwatch.functions.casts import cast_timestamps
from ingestwatch.sources.json_files import inferred_schema, read_json


def test_json_lines_round_trip(spark, sf001, scratch):
    trips = spark.read.parquet(f"{sf001}/trip_lines.parquet").select("file_name", "line_number")
    trips.write.json(os.path.join(scratch, "out"))
    back = read_json(spark, os.path.join(scratch, "out"), "file_name string, line_number int")
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0
    assert set(inferred_schema(spark, os.path.join(scratch, "out")).fieldNames()) == {
        "file_name", "line_number"}


def test_multi_line_array_file(spark, scratch):
    # Metric records made up for the test.
    path = os.path.join(scratch, "records.json")
    with open(path, "w") as fh:
        json.dump([{"Application": "a", "LastRecordsCount": 45},
                   {"Application": "b", "LastRecordsCount": 7}], fh, indent=2)
    rows = read_json(spark, path, multi_line=True).orderBy("Application").collect()
    assert [(r.Application, r.LastRecordsCount) for r in rows] == [("a", 45), ("b", 7)]


def test_cast_timestamps_in_place(spark):
    df = spark.createDataFrame([("2024-05-01 10:00:00", "x", 1), ("junk", "y", 2)],
                               "pickup string, other string, n int")
    out = cast_timestamps(df, ["pickup"])
    assert out.columns == df.columns
    assert [r.pickup is None for r in out.orderBy("n").collect()] == [False, True]
    with pytest.raises(Exception):
        cast_timestamps(df, ["pickup"], strict=True).collect()


def test_cast_of_misspelt_column_fails_before_reading(spark):
    df = spark.createDataFrame([("2024-05-01 10:00:00",)], "tpep_dropoff_datetime string")
    with pytest.raises(AnalysisException):
        cast_timestamps(df, ["pep_dropoff_datetime"])
