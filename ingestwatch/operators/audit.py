"""The custom audit table: one record per streaming query, appended idempotently.

Audit records are projected from each query's latest progress report and
appended to a table partitioned by destination stream and UTC date.  Each
record carries a stable id built from its query id and time, so appending
the same records again after a retry leaves one row each.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestwatch.operators.progress import audit_records
from ingestwatch.sources import sinks

AUDIT_STREAM = "query_audit"
AUDIT_FIELDS = ["TotalInputRowsCount", "ProcessedInputRowsPerSecond", "InputSink",
                "InputSources", "TimeGenerated", "Application", "RequiredClusterfeature",
                "JobId", "JobName", "CurrentTableName"]
AUDIT_TABLE_COLUMNS = AUDIT_FIELDS + ["stream_name", "date"]


def audit_table_rows(progress: DataFrame, stream: str = AUDIT_STREAM, **labels) -> DataFrame:
    """Audit records with their stream, UTC date and stable record id."""
    return (audit_records(progress, **labels)
            .withColumn("stream_name", F.lit(stream))
            .withColumn("date", F.to_date("TimeGenerated"))
            .withColumn("record_id", sinks.stable_id("JobId", "TimeGenerated")))


def append_audit(rows: DataFrame, path: str) -> None:
    """Append audit rows not yet in the table (partitioned by stream and date)."""
    sinks.append_new(rows, path, "record_id", ["stream_name", "date"])


def read_audit_table(spark: SparkSession, path: str) -> DataFrame:
    """The audit table, one row per record id."""
    return spark.read.parquet(path).dropDuplicates(["record_id"]).select(*AUDIT_TABLE_COLUMNS)


def deliver_audit(rows: DataFrame, send, batch_rows: int = sinks.DEFAULT_BATCH_ROWS
                  ) -> DataFrame:
    """Send audit records to a remote store in batches; one status row per batch."""
    payload = rows.select("record_id", "stream_name", F.to_json(F.struct(*AUDIT_FIELDS))
                          .alias("record"))
    return sinks.deliver(payload, send, "record_id", "stream_name", batch_rows)


def as_records(batch: pd.DataFrame) -> list[str]:
    """The JSON texts of a delivered batch, as a sender receives them."""
    return batch["record"].tolist()
