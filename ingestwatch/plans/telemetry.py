"""Jobs over captured streaming telemetry and application logs.

Each job takes a session and the folder holding the telemetry tables and
returns a DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestwatch.operators import audit, delivery, ingests, lifecycle, logs, progress
from ingestwatch.session import ensure_utc, new_work_dir
from ingestwatch.sources import sinks
from ingestwatch.sources.tables import (CHECKPOINT_COMMITS, DELIVERY_RECORDS, DELIVERY_STATUS,
                                        INGEST_ATTEMPTS, LOG_RECORDS, QUERY_EVENTS, QUERY_PROGRESS, read_back,
                                        read_if_written, read_table)
from ingestwatch.streaming.capture import write_telemetry_tables


def _progress(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, QUERY_PROGRESS)


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, QUERY_EVENTS)


def _logs(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, LOG_RECORDS)


# -- progress reports -------------------------------------------------------

def progress_capture(spark, base_dir, folder: str | None = None):
    """Write the progress and lifecycle tables to ``folder`` and return the progress table."""
    folder = folder or new_work_dir(spark, "telemetry")
    write_telemetry_tables(_progress(spark, base_dir), _events(spark, base_dir), folder)
    return spark.read.parquet(f"{folder}/progress")


def batch_metrics(spark, base_dir, name: str = progress.METRIC):
    return progress.batch_metrics(_progress(spark, base_dir), name)


def run_totals(spark, base_dir):
    return progress.run_totals(_progress(spark, base_dir))


def running_totals(spark, base_dir):
    return progress.running_totals(_progress(spark, base_dir))


def latest_progress(spark, base_dir):
    return progress.latest_progress(_progress(spark, base_dir))


def audit_records(spark, base_dir, **labels):
    return progress.audit_records(_progress(spark, base_dir), **labels)


def batch_custom_dimensions(spark, base_dir):
    return progress.batch_custom_dimensions(_progress(spark, base_dir))


def observed_input_mismatch(spark, base_dir):
    return progress.observed_input_mismatch(_progress(spark, base_dir))


def duplicate_captures(spark, base_dir):
    return progress.duplicate_captures(_progress(spark, base_dir))


def batch_id_reuse(spark, base_dir):
    return progress.batch_id_reuse(_progress(spark, base_dir))


def source_throughput_daily(spark, base_dir):
    return progress.source_throughput_daily(_progress(spark, base_dir))


def query_throughput_hourly(spark, base_dir):
    return progress.query_throughput_hourly(_progress(spark, base_dir))


def batch_latency_percentiles(spark, base_dir):
    return progress.batch_latency_percentiles(_progress(spark, base_dir))


def throughput_anomalies(spark, base_dir, z_max: float = 3.0):
    return progress.throughput_anomalies(_progress(spark, base_dir), z_max)


def format_timestamps(spark, base_dir):
    return progress.format_timestamps(_progress(spark, base_dir))


def capture_delay(spark, base_dir):
    return progress.capture_delay(_progress(spark, base_dir))


def query_table_names(spark, base_dir, suffix: str = "_nytaxi"):
    return progress.query_table_names(_progress(spark, base_dir), suffix)


# -- run lifecycle ----------------------------------------------------------

def lifecycle_capture(spark, base_dir):
    return lifecycle.lifecycle_table(_events(spark, base_dir))


def run_durations(spark, base_dir):
    return lifecycle.run_durations(_events(spark, base_dir))


def failure_classes(spark, base_dir):
    return lifecycle.failure_classes(_events(spark, base_dir))


def failed_runs_daily(spark, base_dir):
    return lifecycle.failed_runs_daily(_events(spark, base_dir))


def unfinished_runs(spark, base_dir):
    return lifecycle.unfinished_runs(_progress(spark, base_dir), _events(spark, base_dir))


def stalled_queries(spark, base_dir, as_of=None, minutes: float = 30.0):
    return lifecycle.stalled_queries(_progress(spark, base_dir), _events(spark, base_dir),
                                     as_of, minutes)


def run_summary(spark, base_dir):
    """Store the summary of every finished run, log one record for each, and return the summary."""
    summary = lifecycle.run_summary(_progress(spark, base_dir), _events(spark, base_dir))
    work = new_work_dir(spark, "run-summary")
    summary.write.parquet(f"{work}/summary")
    stored = read_back(f"{work}/summary", summary)
    lifecycle.summary_log_records(stored).write.parquet(f"{work}/log")
    return stored


def query_inventory(spark, base_dir):
    return lifecycle.query_inventory(_progress(spark, base_dir), _events(spark, base_dir))


def restart_chains(spark, base_dir):
    return lifecycle.restart_chains(_progress(spark, base_dir), _events(spark, base_dir))


def lifecycle_messages(spark, base_dir):
    return lifecycle.lifecycle_messages(_progress(spark, base_dir), _events(spark, base_dir))


def run_error_counts(spark, base_dir):
    return lifecycle.run_error_counts(_logs(spark, base_dir), _events(spark, base_dir))


def failed_run_last_error(spark, base_dir):
    return lifecycle.failed_run_last_error(_logs(spark, base_dir), _events(spark, base_dir))


def query_uptime_daily(spark, base_dir):
    return lifecycle.query_uptime_daily(_progress(spark, base_dir), _events(spark, base_dir))


def ingest_run_report(spark, base_dir):
    return ingests.ingest_run_report(read_table(spark, base_dir, INGEST_ATTEMPTS),
                                     _progress(spark, base_dir))


# -- application logs -------------------------------------------------------

def severity_filter(spark, base_dir, min_level: int = logs.INFO):
    return logs.severity_filter(_logs(spark, base_dir), min_level)


def route_logs(spark, base_dir):
    return logs.route_logs(_logs(spark, base_dir))


def log_export(spark, base_dir, min_level: int = logs.INFO):
    """Write the export, one folder per destination and day, and read it back."""
    rows = logs.log_export(_logs(spark, base_dir), min_level)
    path = new_work_dir(spark, "log-export")
    logs.write_log_export(rows, path)
    return read_back(path, rows)


def log_dedup(spark, base_dir):
    return logs.dedup_records(_logs(spark, base_dir))


def error_rate_by_logger(spark, base_dir):
    return logs.error_rate_by_logger(_logs(spark, base_dir))


def exception_top_types(spark, base_dir, k: int = 5):
    return logs.exception_top_types(_logs(spark, base_dir), k)


def log_level_daily(spark, base_dir):
    return logs.log_level_daily(_logs(spark, base_dir))


def log_property_columns(spark, base_dir):
    return logs.log_property_columns(_logs(spark, base_dir))


def exception_signatures(spark, base_dir):
    return logs.exception_signatures(_logs(spark, base_dir))


def custom_dimension_records(spark, base_dir):
    return logs.custom_dimension_records(_logs(spark, base_dir))


def log_message_patterns(spark, base_dir):
    return logs.log_message_patterns(_logs(spark, base_dir))


def error_incidents(spark, base_dir, gap_hours: float = 6.0):
    return logs.error_incidents(_logs(spark, base_dir), gap_hours)


# -- delivery -------------------------------------------------------------------

def audit_upload(spark, base_dir, stream: str = audit.AUDIT_STREAM, table_path: str | None = None,
                 send=None, status_path: str | None = None):
    """Append every query's audit record to the audit table, deliver it, and return the table.

    ``send(destination, batch)`` delivers a batch to the log store (by default
    a folder).  Each batch leaves a row in the status table; one that fails
    is marked so with its record ids, and the others still go.  Tables live
    under the shared checkpoint folder unless paths are given; appending
    again after a retry adds nothing.
    """
    work = new_work_dir(spark, "audit-upload")
    path = table_path or f"{work}/table"
    records = audit.audit_table_rows(_progress(spark, base_dir), stream)
    records.write.parquet(f"{work}/records")
    rows = read_back(f"{work}/records", records)
    audit.append_audit(rows, path)
    statuses = audit.deliver_audit(rows, send or sinks.FolderDrop(f"{work}/store"))
    statuses.write.mode("append").parquet(status_path or f"{work}/status")
    return audit.read_audit_table(spark, path)


def log_store_delivery(spark, base_dir, store: str | None = None, batch_rows: int = 500):
    """Deliver routed log records in batches to a log store; return one status per batch.

    ``store`` is a folder standing for the store's ingestion endpoint (a
    fresh one under the shared folder by default).  Statuses are written
    once, so each batch is sent once per run; records of failed batches are
    kept next to them for a retry.
    """
    work = new_work_dir(spark, "log-delivery")
    exported = logs.log_export(_logs(spark, base_dir)).withColumn(
        "record_id", F.col("record_id").cast("string"))
    exported.write.parquet(f"{work}/export")
    rows = read_back(f"{work}/export", exported)
    statuses = sinks.deliver(rows, sinks.FolderDrop(store or f"{work}/store"), "record_id",
                             "destination", batch_rows)
    statuses.write.mode("append").parquet(f"{work}/status")
    written = spark.read.parquet(f"{work}/status")
    sinks.failed_records(rows, written, "record_id").write.mode("append").parquet(
        f"{work}/failed")
    return written.drop("record_ids")


def _deliveries(spark, base_dir):
    ensure_utc(spark)
    return (read_table(spark, base_dir, DELIVERY_STATUS), read_table(spark, base_dir, DELIVERY_RECORDS))


def delivery_retry_backlog(spark, base_dir):
    return delivery.delivery_retry_backlog(*_deliveries(spark, base_dir))


def log_delivery_reconciliation(spark, base_dir):
    return delivery.log_delivery_reconciliation(logs.log_export(_logs(spark, base_dir)),
                                                *_deliveries(spark, base_dir))


def log_delivery_delay(spark, base_dir):
    return delivery.log_delivery_delay(logs.log_export(_logs(spark, base_dir)), *_deliveries(spark, base_dir))


def log_redelivery(spark, base_dir, send=None, work: str | None = None, batch_rows: int = 500):
    """Send every exported record that has not reached its destination, and return those records.

    ``send(destination, batch)`` delivers a batch (by default to a folder).
    Each batch leaves a row in the table ``status`` of the folder ``work``, a
    fresh one unless given.  A further run with the same folder leaves out
    what arrived before and sends the records of failed batches again.
    """
    work = work or new_work_dir(spark, "log-redelivery")
    due = delivery.not_arrived(logs.log_export(_logs(spark, base_dir)), *_deliveries(spark, base_dir))
    earlier = read_if_written(spark, f"{work}/status")
    if earlier is not None:
        arrived = earlier.where(F.col("status") == "sent").select(
            "destination", F.explode(F.col("record_ids").cast("array<bigint>")).alias("record_id"))
        due = due.join(arrived, ["record_id", "destination"], "left_anti").select(*due.columns)
    pending = f"{new_work_dir(spark, 'log-pending')}/records"
    due.write.parquet(pending)
    rows = read_back(pending, due)
    statuses = sinks.deliver(rows, send or sinks.FolderDrop(f"{work}/store"), "record_id",
                             "destination", batch_rows)
    statuses.write.mode("append").parquet(f"{work}/status")
    return rows


def silent_loggers(spark, base_dir, as_of_micros: int | None = None):
    return logs.silent_loggers(_logs(spark, base_dir), as_of_micros)


def progress_capture_gaps(spark, base_dir):
    return progress.progress_capture_gaps(read_table(spark, base_dir, CHECKPOINT_COMMITS), _progress(spark, base_dir))
