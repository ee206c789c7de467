"""Readers for the telemetry tables.

The raw inputs are Parquet tables in one folder, one file (or folder) per
table.  Readers only name the columns a job needs, so the Parquet scan
prunes the rest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TRIP_LINES = "trip_lines"
QUERY_PROGRESS = "query_progress"
QUERY_EVENTS = "query_events"
LOG_RECORDS = "log_records"
METRIC_UPLOADS = "metric_uploads"
STREAM_COLUMNS = "stream_columns"
INGEST_ATTEMPTS = "ingest_attempts"
DELIVERY_STATUS = "delivery_status"
DELIVERY_RECORDS = "delivery_records"
CHECKPOINT_COMMITS = "checkpoint_commits"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_back(path: str, written: DataFrame) -> DataFrame:
    """The table at ``path`` with the columns of the rows just written to it, even when there were none."""
    return written.sparkSession.read.schema(written.schema).parquet(path).select(*written.columns)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the telemetry folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
