"""Batch jobs over landed trip lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestwatch.operators import trips
from ingestwatch.plans.loads import (load_by_file, load_checked_trips, load_missed_files,
                                     load_trip_lines, summarise_files)
from ingestwatch.session import ensure_utc, new_work_dir
from ingestwatch.sources.tables import INGEST_ATTEMPTS, TRIP_LINES, read_back, read_table
from ingestwatch.streaming.trips import inferred_fields, store_inferred_schema


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, TRIP_LINES)


def _load(spark, base_dir, strict):
    """Load into a fresh table beside the checkpoints, with a status record, and read it back."""
    work = new_work_dir(spark, "trip-load")
    load_trip_lines(spark, _lines(spark, base_dir), f"{work}/trips", f"{work}/status", strict)
    return spark.read.parquet(f"{work}/trips")


def trip_batch_load(spark, base_dir):
    """Load all landed trip lines; a time text that doesn't convert becomes null."""
    return _load(spark, base_dir, strict=False)


def trip_strict_load(spark, base_dir):
    """Load all landed trip lines; the first time text that doesn't convert fails the load.

    The failure leaves an error status record and no rows.
    """
    return _load(spark, base_dir, strict=True)


def trip_quarantine(spark, base_dir):
    """Load only lines that pass every check, store the others by reason, and return those."""
    lines, work = _lines(spark, base_dir), new_work_dir(spark, "checked-trips")
    load_checked_trips(spark, lines, f"{work}/trips", f"{work}/quarantine")
    return read_back(f"{work}/quarantine", trips.trip_quarantine(lines))


def trip_load_by_file(spark, base_dir):
    """Load each landed file wholly or not at all, and return one outcome per file."""
    work = new_work_dir(spark, "trip-files")
    return load_by_file(spark, _lines(spark, base_dir), f"{work}/trips", f"{work}/status",
                        f"{work}/staging")


def trip_missed_files_load(spark, base_dir):
    """Load the landed files that no ingest has loaded, and return their rows."""
    work = new_work_dir(spark, "missed-files")
    load_missed_files(spark, _lines(spark, base_dir), read_table(spark, base_dir, INGEST_ATTEMPTS),
                      f"{work}/trips", f"{work}/status")
    return spark.read.parquet(f"{work}/trips")


def trip_dedup(spark, base_dir):
    return trips.trip_dedup(_lines(spark, base_dir))


def trip_file_counts(spark, base_dir):
    return trips.trip_file_counts(_lines(spark, base_dir))


def trip_preview(spark, base_dir, n: int = 20):
    return trips.trip_preview(_lines(spark, base_dir), n)


def trip_null_profile(spark, base_dir):
    return trips.trip_null_profile(_lines(spark, base_dir))


def trip_validation_daily(spark, base_dir):
    return trips.trip_validation_daily(_lines(spark, base_dir))


def late_file_report(spark, base_dir, hours: float = 24.0):
    return trips.late_file_report(_lines(spark, base_dir), hours)


def ingest_reconciliation(spark, base_dir):
    return trips.ingest_reconciliation(_lines(spark, base_dir))


def trip_schema_inference(spark, base_dir, schema_dir: str | None = None):
    """Infer the schema of all landed lines and store it as the next version in ``schema_dir``.

    A summary of each file is kept beside the versions, so a later run with
    the same folder parses the lines of new files only.
    """
    state = schema_dir or f"{new_work_dir(spark, 'trip-schema')}/versions"
    summarise_files(spark, _lines(spark, base_dir), f"{state}-shapes")
    store_inferred_schema(spark, trips.schema_of_shapes(spark.read.parquet(f"{state}-shapes")), state)
    return inferred_fields(spark, state)


def trip_schema_drift(spark, base_dir, known: list[str] | None = None):
    return trips.trip_schema_drift(_lines(spark, base_dir), known)


def trip_schema_versions(spark, base_dir):
    return trips.trip_schema_versions(_lines(spark, base_dir))


def trip_day_completeness(spark, base_dir, percent: float = 99):
    return trips.trip_day_completeness(_lines(spark, base_dir), percent)


def trip_repeated_loads(spark, base_dir):
    return trips.trip_repeated_loads(_lines(spark, base_dir), read_table(spark, base_dir, INGEST_ATTEMPTS))


def trip_rescued_values(spark, base_dir, rescued: str | None = None):
    """Append the values that the trip table can't hold to the table ``rescued``, a fresh one unless given; return it."""
    path = rescued or f"{new_work_dir(spark, 'trip-rescue')}/values"
    rows = trips.trip_rescued_values(_lines(spark, base_dir))
    rows.write.mode("append").parquet(path)
    return read_back(path, rows)
