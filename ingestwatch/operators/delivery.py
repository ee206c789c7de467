"""Delivery of log records to the log store, checked against the status table.

``delivery_status`` holds one row per attempt to send a batch and
``delivery_records`` the records of each batch.  A record may be in several
batches, and a batch may be tried several times, also at more than one
destination.  A record has arrived at a destination when any batch holding it
was sent there.  Repeated rows in either table change nothing: only minima,
maxima and distinct counts are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def record_attempts(status: DataFrame, records: DataFrame) -> DataFrame:
    """One row per record, batch and destination tried: was it sent there, and when did it fail.

    Attempts shrink to one row per batch and destination before they meet the records.
    """
    failed = F.col("status") == "failed"
    batches = (status.where(F.col("status").isin("sent", "failed"))
               .groupBy("batch_id", "destination")
               .agg(F.max(F.col("status") == "sent").alias("sent"),
                    F.max(failed).alias("failed"),
                    F.min(F.when(failed, F.col("attempted_at"))).alias("first_failed_at"),
                    F.max(F.when(failed, F.col("attempted_at"))).alias("last_failed_at")))
    return records.select("batch_id", "record_id").join(batches, "batch_id")


def delivery_retry_backlog(status: DataFrame, records: DataFrame) -> DataFrame:
    """Records per destination and day of their first failure that still wait for a retry."""
    tried = record_attempts(status, records)
    waiting = (tried.groupBy("record_id", "destination")
               .agg(F.max("sent").alias("arrived"),
                    F.to_date(F.min("first_failed_at")).alias("date"))
               .where(~F.col("arrived")).drop("arrived"))
    return (tried.where("failed").join(waiting, ["record_id", "destination"])
            .groupBy("destination", "date")
            .agg(F.count_distinct("record_id").alias("waiting_records"),
                 F.count_distinct("batch_id").alias("waiting_batches"),
                 F.max("last_failed_at").alias("last_attempt_at")))


def log_delivery_reconciliation(exported: DataFrame, status: DataFrame,
                                records: DataFrame) -> DataFrame:
    """Exported records per destination and day: due, delivered, waiting, untried, repeated."""
    outcomes = (record_attempts(status, records).groupBy("record_id", "destination")
                .agg(F.count_distinct(F.when(F.col("sent"), F.col("batch_id"))).alias("sent_batches")))
    due = exported.select("record_id", "destination", "date").join(
        outcomes, ["record_id", "destination"], "left")
    sent = F.col("sent_batches")
    return due.groupBy("destination", "date").agg(
        F.count(F.lit(1)).alias("due"),
        F.count(F.when(sent > 0, F.lit(1))).alias("delivered"),
        F.count(F.when(sent == 0, F.lit(1))).alias("waiting"),
        F.count(F.when(sent.isNull(), F.lit(1))).alias("untried"),
        F.count(F.when(sent > 1, F.lit(1))).alias("repeated"))


def log_delivery_delay(exported: DataFrame, status: DataFrame, records: DataFrame) -> DataFrame:
    """Per destination and day how long exported records took to arrive, and how many took over an hour."""
    sent = (status.where(F.col("status") == "sent").groupBy("batch_id", "destination")
            .agg(F.min("attempted_at").alias("sent_at")))
    arrived = (records.select("batch_id", "record_id").join(sent, "batch_id")
               .groupBy("record_id", "destination").agg(F.min("sent_at").alias("sent_at")))
    delay = (F.unix_micros("sent_at") - F.unix_micros("timestamp")) / 1e6
    delays = exported.select("record_id", "destination", "date", "timestamp").join(
        arrived, ["record_id", "destination"]).withColumn("delay", delay)
    return delays.groupBy("destination", "date").agg(
        F.count(F.lit(1)).alias("delivered"), F.avg("delay").alias("mean_delay_seconds"),
        F.percentile_approx("delay", 0.95, 10_000).alias("p95_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"), F.count_if(F.col("delay") > 3600).alias("late_records"))


def not_arrived(exported: DataFrame, status: DataFrame, records: DataFrame) -> DataFrame:
    """The exported rows that no batch has brought to their destination."""
    arrived = record_attempts(status, records).where("sent").select("record_id", "destination")
    return exported.join(arrived, ["record_id", "destination"], "left_anti").select(*exported.columns)
