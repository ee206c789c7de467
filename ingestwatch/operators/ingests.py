"""Trip ingest runs, from the status records that each attempt leaves.

``ingest_attempts`` holds one record per attempt of an ingest (its first
start, restarts and further passes), with the files the attempt loaded.  A
record may be written twice; copies are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestwatch.operators.progress import reduce_reports, run_totals_of, with_metric


def ingest_run_report(attempts: DataFrame, progress: DataFrame) -> DataFrame:
    """Per ingest its last status, attempts, restarts, files, schema versions and rows read.

    Attempts, files and run totals are stacked and aggregated once per
    ingest, so an ingest with very many files isn't gathered in one row.
    """
    records = attempts.dropDuplicates(["record_id"])
    files = attempts.select("ingest_id", F.explode("files").alias("file"))
    measured = with_metric(reduce_reports(progress))
    totals = run_totals_of(measured).select("run_id", "total_rows").join(
        measured.groupBy("run_id").agg(F.sum("num_input_rows").alias("input_rows")), "run_id")
    runs = attempts.select("ingest_id", "run_id").distinct().join(totals, "run_id").drop("run_id")
    stacked = (records.drop("files").withColumn("is_attempt", F.lit(True))
               .unionByName(files, allowMissingColumns=True)
               .unionByName(runs, allowMissingColumns=True))
    is_attempt = F.col("is_attempt")
    last = F.max_by(F.when(is_attempt, F.struct("query_id", "status", "logged_at")),
                    F.when(is_attempt, F.struct("logged_at", "record_id")))
    return (stacked.groupBy("ingest_id").agg(
        last.alias("last"),
        F.count("is_attempt").alias("attempts"),
        F.count(F.when(F.col("status") == "retry", F.lit(1))).alias("restarts"),
        F.count_distinct("file").alias("files"),
        F.count_distinct("schema_version").alias("schema_versions"),
        F.coalesce(F.sum("input_rows"), F.lit(0)).alias("input_rows"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("measured_rows"))
        .select("ingest_id", F.col("last.query_id").alias("query_id"),
                F.col("last.status").alias("last_status"),
                F.col("last.logged_at").alias("last_logged_at"), "attempts", "restarts", "files",
                "schema_versions", "input_rows", "measured_rows"))


def missed_lines(lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """The landed lines of files that no attempt lists, whatever its outcome."""
    listed = attempts.select(F.explode("files").alias("file_name"))
    return lines.join(listed, "file_name", "left_anti").select(*lines.columns)
