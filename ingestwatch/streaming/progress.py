"""Run totals and audit records kept current while progress reports stream in.

Identical captures of a report collapse in the state store.  Captures that
differ are all appended, marked with what decides between them: whether they
carry the measured values, and when they were received.  Readers of the table
take the preferred one, so a measured report wins over its unmeasured twin in
whichever order the two arrive.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestwatch.operators import progress
from ingestwatch.sources.tables import read_if_written
from ingestwatch.streaming.capture import ProgressRecorder

#: What tells differing captures of one report apart.
CAPTURE = ["run_id", "batch_id", "received_at", "measured"]


def distinct_captures(reports: DataFrame) -> DataFrame:
    return (reports.withColumn("measured", progress.has_metric(F.col("observed_metrics")))
            .dropDuplicates(CAPTURE))


def preferred(captures: DataFrame) -> DataFrame:
    """One row per (run_id, batch_id): a measured capture first, then the one received last."""
    others = [c for c in captures.columns if c not in ("run_id", "batch_id")]
    best = captures.groupBy("run_id", "batch_id").agg(
        F.max_by(F.struct(*others), F.struct("measured", "received_at")).alias("best"))
    return best.select("run_id", "batch_id", "best.*")


def _append(rows: DataFrame, target: str, checkpoint: str, *partition_by: str,
            on_progress: Callable[[], None] | None = None) -> ProgressRecorder:
    query = (rows.writeStream.format("parquet").partitionBy(*partition_by)
             .option("path", target).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).outputMode("append").start())
    recorder = ProgressRecorder()
    recorder.watch(query, on_progress=on_progress)
    return recorder


def measures_stream(reports: DataFrame, target: str, checkpoint: str,
                    totals: str | None = None) -> ProgressRecorder:
    """Append the measured values of each report to ``target`` as micro-batches complete.

    With ``totals``, the totals of all runs so far are written there after the
    micro-batches: each time as a new snapshot, which replaces the one before
    for readers as soon as it is whole (see :func:`latest_totals`).
    """
    spark = reports.sparkSession
    values = progress.with_metric(distinct_captures(reports)).select(
        *CAPTURE, "query_id", "has_metric", "cnt", "avg_value")

    def emit() -> None:
        if read_if_written(spark, target) is None:  # nothing but empty micro-batches so far
            return
        seq = time.time_ns()
        current_run_totals(spark, target).write.parquet(f"{totals}/snapshot={seq}")
        spark.createDataFrame([(seq,)], SNAPSHOTS).coalesce(1).write.mode("append").json(f"{totals}/_snapshots")

    return _append(values, target, checkpoint, on_progress=emit if totals else None)


#: Layout of the log of whole snapshots.
SNAPSHOTS = "seq long"


def latest_totals(spark: SparkSession, totals: str) -> DataFrame | None:
    """The run totals of the latest whole snapshot under ``totals``; None before the first."""
    try:
        latest = spark.read.schema(SNAPSHOTS).json(f"{totals}/_snapshots").agg(F.max("seq")).first()[0]
    except AnalysisException:
        return None
    return spark.read.parquet(f"{totals}/snapshot={latest}")


def current_run_totals(spark: SparkSession, target: str) -> DataFrame:
    """Totals per run (rows, batches, means) over all reports streamed so far.

    The table holds eight narrow columns per report, and nothing of it is
    kept on the driver.
    """
    return progress.run_totals_of(preferred(spark.read.parquet(target))).select(
        "run_id", "query_id", "total_rows", "num_batches", "overall_avg_value",
        "weighted_avg_value")


def audit_stream(reports: DataFrame, target: str, checkpoint: str, **labels) -> ProgressRecorder:
    """Append an audit record per report as micro-batches complete."""
    rows = distinct_captures(reports).select(*CAPTURE, *progress.audit_fields(**labels))
    return _append(rows.withColumn("date", F.to_date("TimeGenerated")), target, checkpoint, "date")


AUDIT_COLUMNS = ["run_id", "batch_id", "TotalInputRowsCount", "ProcessedInputRowsPerSecond",
                 "InputSink", "InputSources", "TimeGenerated", "Application",
                 "RequiredClusterfeature", "JobId", "JobName", "CurrentTableName"]


def read_audit(spark: SparkSession, target: str) -> DataFrame:
    """One audit record per report."""
    return preferred(spark.read.parquet(target)).select(*AUDIT_COLUMNS)
