"""Jobs checked against a plain-Python computation over the same rows."""

from __future__ import annotations

import ast
import json
import math
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ingestwatch.operators import audit, logs, trips
from ingestwatch.plans import trips as trip_jobs
from ingestwatch.sources import sinks

DECLARED = trips.TRIP_FIELD_NAMES


def _objects(lines):
    for row in lines:
        if row["line"].strip() == "":
            continue
        try:
            obj = json.loads(row["line"])
        except ValueError:
            continue
        if isinstance(obj, dict):
            yield row, obj


def _leaves(obj, prefix=""):
    for key, value in obj.items():
        if isinstance(value, dict):
            yield from _leaves(value, prefix + key + ".")
        else:
            yield prefix + key, value


def _kind(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, int):
        return "int" if -2**63 <= value < 2**63 else "big"
    if isinstance(value, float):
        return "frac"
    if isinstance(value, str):
        return "str"
    return "other"


def _type_name(kinds):
    if not kinds:
        return "string"
    if kinds == {"int"}:
        return "bigint"
    if kinds <= {"int", "frac"}:
        return "double"
    if kinds == {"bool"}:
        return "boolean"
    return "string"


def _lines(path):
    con = duckdb.connect()
    return [dict(zip(["file_name", "file_modified", "line_number", "line"], r))
            for r in con.sql(f"SELECT file_name, file_modified, line_number, line "
                             f"FROM read_parquet('{path}/trip_lines.parquet')").fetchall()]


@pytest.fixture(scope="module")
def lines(sf001):
    return _lines(sf001)


def test_schema_inference_matches_python(spark, sf001, lines):
    kinds = defaultdict(set)
    for _, obj in _objects(lines):
        for field, value in _leaves(obj):
            k = _kind(value)
            kinds[field]
            if k:
                kinds[field].add(k)
    expected = {f: _type_name(k) for f, k in kinds.items()}
    got = {r.field: r.data_type for r in trip_jobs.trip_schema_inference(spark, sf001).collect()}
    assert got == expected


def test_schema_versions_match_python(spark, sf001, lines):
    files = defaultdict(set)
    stamps = {}
    for row, obj in _objects(lines):
        files[row["file_name"]].update(f for f, _ in _leaves(obj))
        stamps[row["file_name"]] = row["file_modified"]
    version, seen, expected = 0, set(), {}
    for name in sorted(files, key=lambda n: (stamps[n], n)):
        new = files[name] - seen
        if new:
            version += 1
            for field in new:
                expected[field] = (version, name)
            seen |= new
    got = {r.field: (r.version, r.first_file_name)
           for r in trip_jobs.trip_schema_versions(spark, sf001).collect()}
    assert got == expected


def test_schema_inference_on_built_lines(spark):
    # Lines made up for the test, including malformed and odd values.
    rows = ['{"a": 1, "b": 1.5, "c": "x", "d": {"e": true}, "f": null}',
            '{"a": 2, "b": 2, "c": 3, "d": {"e": false, "g": 1e3}}',
            '{"a": 3.0, "h": [1]}', '{"a": ', '', '[1, 2]', '"text"']
    df = spark.createDataFrame([("f", None, i, r) for i, r in enumerate(rows)],
                               "file_name string, file_modified timestamp, line_number int, "
                               "line string")
    got = {r.field: r.data_type for r in trips.trip_schema_inference(df).collect()}
    assert got == {"a": "double", "b": "double", "c": "string", "d.e": "boolean",
                   "d.g": "double", "f": "string", "h": "string"}


def test_custom_dimensions_match_python(spark, sf001):
    con = duckdb.connect()
    rows = con.sql(f"SELECT DISTINCT ON (record_id) record_id, logger_name, message FROM "
                   f"read_parquet('{sf001}/log_records.parquet')").fetchall()
    expected = {}
    for rid, logger, message in rows:
        try:
            outer = ast.literal_eval(message.strip())
        except (ValueError, SyntaxError):
            continue
        if isinstance(outer, dict) and list(outer) == ["custom_dimensions"]:
            dims = outer["custom_dimensions"]
            if isinstance(dims, dict):
                expected[rid] = (logger, dims.get("avg_value"), dims.get("query_name"),
                                 dims.get("query_id"))
    got = {r.record_id: (r.logger_name, r.avg_value, r.query_name, r.query_id)
           for r in logs.custom_dimension_records(
               spark.read.parquet(f"{sf001}/log_records.parquet")).collect()}
    assert got == expected and len(got) > 0


def _exact_rank_ok(values, answer, q):
    n = len(values)
    ordered = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == answer]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_sender_failure_gives_failed_rows_and_others_go(spark, scratch):
    drop = sinks.FolderDrop(os.path.join(scratch, "store"))

    def send(destination, batch):
        if destination == "exceptions":
            raise ConnectionError("store refused the batch")
        drop(destination, batch)

    rows = spark.createDataFrame(
        [(str(i), "exceptions" if i % 3 == 0 else "traces", f"m{i}") for i in range(30)],
        "record_id string, destination string, message string").repartition(2)
    statuses = sinks.deliver(rows, send, "record_id", "destination", batch_rows=4)
    statuses.write.parquet(os.path.join(scratch, "status"))
    written = spark.read.parquet(os.path.join(scratch, "status"))
    by_status = {r.status: r.n for r in written.groupBy("status").agg(
        F.sum("records").alias("n")).collect()}
    assert by_status == {"failed": 10, "sent": 20}
    failed = sinks.failed_records(rows, written, "record_id")
    assert sorted(int(r.record_id) for r in failed.collect()) == list(range(0, 30, 3))
    stored = sum(len(open(os.path.join(d, f)).readlines())
                 for d, _, fs in os.walk(os.path.join(scratch, "store")) for f in fs)
    assert stored == 20


def test_audit_append_is_idempotent(spark, sf001, scratch):
    path = os.path.join(scratch, "audit")
    rows = audit.audit_table_rows(spark.read.parquet(f"{sf001}/query_progress.parquet"),
                                  table_name="t_nytaxi")
    audit.append_audit(rows, path)
    audit.append_audit(rows, path)
    table = spark.read.parquet(path)
    queries = spark.read.parquet(f"{sf001}/query_progress.parquet").select(
        "query_id").distinct().count()
    assert table.count() == queries
    assert table.select("JobId").distinct().count() == queries


def test_inferred_schema_is_stored_with_versions(spark, sf001, scratch):
    from ingestwatch.streaming import trips as trip_streams

    folder = os.path.join(scratch, "schema")
    inferred = trip_jobs.trip_schema_inference(spark, sf001)
    assert trip_streams.latest_inferred_schema(spark, folder) is None
    assert trip_streams.store_inferred_schema(spark, inferred, folder) == 1
    assert trip_streams.store_inferred_schema(spark, inferred, folder) == 2
    schema = trip_streams.latest_inferred_schema(spark, folder)
    assert schema["trip_id"].dataType.simpleString() == "bigint"
    assert schema["device"].dataType.simpleString() == "struct<firmware:string,meter_id:string>"


def test_log_export_is_written_by_destination_and_day(spark, sf001, scratch):
    records = spark.read.parquet(f"{sf001}/log_records.parquet")
    rows = logs.log_export(records)
    path = os.path.join(scratch, "export")
    logs.write_log_export(rows, path)
    folders = {d for d in os.listdir(path) if d.startswith("destination=")}
    assert folders == {f"destination={r.destination}"
                       for r in rows.select("destination").distinct().collect()}
    back = spark.read.parquet(path).select(*logs.EXPORT_COLUMNS)
    assert back.count() == rows.count() == rows.select("record_id").distinct().count()


def test_log_store_delivery_sends_every_exported_record(spark, sf001, scratch):
    from ingestwatch.plans import telemetry

    store = os.path.join(scratch, "store")
    statuses = telemetry.log_store_delivery(spark, sf001, store=store, batch_rows=250)
    exported = telemetry.log_export(spark, sf001).count()
    rows = statuses.collect()
    assert sum(r.records for r in rows) == exported
    assert {r.status for r in rows} == {"sent"} and max(r.records for r in rows) <= 250
    stored = sum(1 for d, _, fs in os.walk(store) for f in fs for _ in open(os.path.join(d, f)))
    assert stored == exported


def test_failed_audit_batch_leaves_a_status_row_and_the_rest_go(spark, sf001, scratch):
    from ingestwatch.plans import telemetry

    table, status_path = os.path.join(scratch, "table"), os.path.join(scratch, "status")

    def refuse(destination, batch):
        raise ConnectionError("store is away")

    for send in (refuse, None):
        rows = telemetry.audit_upload(spark, sf001, table_path=table, send=send, status_path=status_path)
    statuses = spark.read.parquet(status_path).groupBy("status").agg(F.sum("records").alias("n")).collect()
    assert {r.status: r.n for r in statuses} == {"failed": rows.count(), "sent": rows.count()}
    assert rows.select("JobId").distinct().count() == spark.read.parquet(table).count()
