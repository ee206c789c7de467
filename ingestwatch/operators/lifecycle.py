"""Lifecycle of streaming runs: starts, ends, failures and restarts.

``query_events`` holds one row per captured start or end event.  A run is
one start-to-stop span of a query; its end event carries no name (the
name is on the start) and holds the failure text when the run failed.
Events may be captured twice; runs may lack either end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestwatch.functions.time import seconds_between
from ingestwatch.operators.progress import reduce_reports, run_totals_of, with_metric
from ingestwatch.sources.status import LOG_SCHEMA

#: Texts that together mark a failure caused by a field the stored schema
#: lacks: Spark's error class for a raised user error, and the exception
#: the file source raises for an unknown field.
USER_RAISED_MARKER = "[USER_RAISED_EXCEPTION]"
NEW_FIELD_MARKER = "UnknownFieldException"


def failure_decision(exception: Column) -> Column:
    """'retry' for a new-field failure, 'fatal' for any other failure text."""
    retry = exception.contains(USER_RAISED_MARKER) & exception.contains(NEW_FIELD_MARKER)
    return F.when(exception.isNull(), F.lit(None)).when(retry, F.lit("retry")).otherwise(
        F.lit("fatal"))


def lifecycle_table(events: DataFrame) -> DataFrame:
    """One row per run: start, end, failure text and status.

    Only minimum, maximum and arg-max aggregates are used, which identical
    repeated events do not change, so no separate dedup (and shuffle) runs.
    """
    started = F.col("event") == "started"
    ended = F.col("event") == "terminated"
    runs = events.groupBy("run_id").agg(
        F.max("query_id").alias("query_id"),
        F.max_by(F.when(started, F.col("query_name")),
                 F.when(started, F.col("timestamp"))).alias("query_name"),
        F.min(F.when(started, F.col("timestamp"))).alias("started_at"),
        F.max(F.when(ended, F.col("timestamp"))).alias("terminated_at"),
        F.max_by(F.when(ended, F.col("exception")),
                 F.when(ended, F.col("timestamp"))).alias("exception"),
        F.max_by(F.when(ended, F.col("error_class")),
                 F.when(ended, F.col("timestamp"))).alias("error_class"),
    )
    status = (F.when(F.col("terminated_at").isNull(), F.lit("running"))
              .when(F.col("exception").isNotNull(), F.lit("failed"))
              .otherwise(F.lit("stopped")))
    return runs.select("run_id", "query_id", "query_name", "started_at", "terminated_at",
                       "exception", "error_class", status.alias("status"))


def run_durations(events: DataFrame) -> DataFrame:
    runs = lifecycle_table(events)
    return runs.select("run_id", "query_id", "started_at", "terminated_at",
                       seconds_between(F.col("terminated_at"), F.col("started_at"))
                       .alias("duration_seconds"))


def failure_classes(events: DataFrame) -> DataFrame:
    """Each failed run with the decision: retry a new-field failure, else stop."""
    runs = lifecycle_table(events).where(
        F.col("terminated_at").isNotNull() & F.col("exception").isNotNull())
    return runs.select("run_id", "query_id", "error_class",
                       failure_decision(F.col("exception")).alias("decision"))


def failed_runs_daily(events: DataFrame) -> DataFrame:
    """Finished, failed, retryable and fatal runs per query name and UTC day."""
    runs = lifecycle_table(events).where(F.col("terminated_at").isNotNull())
    decision = failure_decision(F.col("exception"))
    return runs.groupBy("query_name", F.to_date("terminated_at").alias("date")).agg(
        F.count(F.lit(1)).alias("finished_runs"),
        F.count("exception").alias("failed_runs"),
        F.count(F.when(decision == "retry", F.lit(1))).alias("retry_runs"),
        F.count(F.when(decision == "fatal", F.lit(1))).alias("fatal_runs"),
    )


def report_activity(progress: DataFrame) -> DataFrame:
    """Per run: latest and earliest report time and distinct batch ids."""
    return progress.groupBy("run_id").agg(
        F.max("timestamp").alias("last_report_at"),
        F.min("timestamp").alias("first_report_at"),
        F.count_distinct("batch_id").alias("reports"))


def unfinished_runs(progress: DataFrame, events: DataFrame) -> DataFrame:
    """Runs with a start and no end, with their last reported activity."""
    runs = lifecycle_table(events).where(
        F.col("started_at").isNotNull() & F.col("terminated_at").isNull())
    joined = runs.join(report_activity(progress), "run_id", "left")
    return joined.select("run_id", "query_id", "query_name", "started_at", "last_report_at",
                         F.coalesce(F.col("reports"), F.lit(0)).alias("reports"))


def latest_activity_time(progress: DataFrame, events: DataFrame):
    """The latest timestamp seen in either table (a single value)."""
    both = progress.select("timestamp").unionByName(events.select("timestamp"))
    return both.agg(F.max("timestamp")).first()[0]


def stalled_queries(progress: DataFrame, events: DataFrame, as_of=None,
                    minutes: float = 30.0) -> DataFrame:
    """Unfinished runs idle for more than ``minutes`` at ``as_of``."""
    if as_of is None:
        as_of = latest_activity_time(progress, events)
    as_of_col = F.lit(as_of).cast("timestamp")
    runs = unfinished_runs(progress, events)
    last = F.greatest(F.col("started_at"), F.col("last_report_at"))
    idle = seconds_between(as_of_col, F.col("last_activity")) / F.lit(60.0)
    idle_micros = F.unix_micros(as_of_col) - F.unix_micros(F.col("last_activity"))
    return (runs.withColumn("last_activity", last)
            .where(idle_micros > F.lit(float(minutes) * 60_000_000.0))
            .select("run_id", "query_id", "query_name", "last_activity",
                    idle.alias("idle_minutes")))


def run_summary(progress: DataFrame, events: DataFrame) -> DataFrame:
    """One row per finished run: measured rows, batches, means and duration."""
    runs = lifecycle_table(events).where(F.col("terminated_at").isNotNull())
    totals = run_totals_of(with_metric(reduce_reports(progress))).drop("query_id")
    joined = runs.join(totals, "run_id", "left")
    return joined.select(
        "run_id", "query_id", "query_name",
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.col("num_batches"), F.lit(0)).cast("bigint").alias("num_batches"),
        F.coalesce(F.col("overall_avg_value"), F.lit(0.0)).alias("overall_avg_value"),
        F.col("weighted_avg_value"),
        seconds_between(F.col("terminated_at"), F.col("started_at")).alias("total_time_taken"),
    )


def summary_log_records(summary: DataFrame) -> DataFrame:
    """One info record per finished run, in the application log's layout.

    The summary's values are in the property ``custom_dimensions`` as JSON.
    The record id follows from the run id, so a repeated record collapses.
    """
    dimensions = F.to_json(F.struct(*summary.columns), {"ignoreNullFields": "false"})
    values = {
        "record_id": F.shiftrightunsigned(F.xxhash64("run_id"), 1),
        "timestamp": F.current_timestamp(),
        "logger_name": F.lit("telemetry.runs"),
        "level_no": F.lit(20),
        "level_name": F.lit("INFO"),
        "message": F.concat(F.lit("run "), F.col("run_id"), F.lit(" finished")),
        "properties": F.array(F.struct(F.lit("custom_dimensions").alias("key"), dimensions.alias("value"))),
        "exc_info": F.lit(False),
        "query_id": F.col("query_id"),
    }
    return summary.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in LOG_SCHEMA])


def query_inventory(progress: DataFrame, events: DataFrame) -> DataFrame:
    """Every query seen: name, runs, first and last activity, batches, rows read.

    Reduced reports and events are stacked and aggregated once per query.
    Events feed only distinct counts, minima, maxima and arg-max, which
    repeated events do not change, so they are not deduplicated first.
    """
    reports = reduce_reports(progress).select(
        "query_id", "run_id", "timestamp", F.lit("report").alias("_kind"), "query_name",
        F.struct("timestamp", "batch_id", "received_at").alias("_order"), "num_input_rows")
    marks = events.select(
        "query_id", "run_id", "timestamp", F.col("event").alias("_kind"), "query_name",
        F.lit(None).cast(reports.schema["_order"].dataType).alias("_order"),
        F.lit(None).cast("bigint").alias("num_input_rows"))
    both = reports.unionByName(marks)
    is_report = F.col("_kind") == "report"
    is_start = F.col("_kind") == "started"
    out = both.groupBy("query_id").agg(
        F.max_by(F.when(is_start, F.col("query_name")), F.when(is_start, F.col("timestamp")))
        .alias("_start_name"),
        F.max_by(F.when(is_report, F.col("query_name")), F.when(is_report, F.col("_order")))
        .alias("_report_name"),
        F.count_distinct("run_id").alias("runs"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.when(is_report, F.lit(1))).alias("batches"),
        F.coalesce(F.sum(F.when(is_report, F.col("num_input_rows"))), F.lit(0)).cast("bigint")
        .alias("input_rows"))
    return out.select(
        "query_id", F.coalesce("_start_name", "_report_name").alias("query_name"),
        "runs", "first_seen", "last_seen", "batches", "input_rows")


def restart_chains(progress: DataFrame, events: DataFrame) -> DataFrame:
    """Runs of each query in start order, with attempt number and the prior run's end.

    The window is partitioned by query and holds one row per run, so its
    size grows with the number of restarts, not with the data.
    """
    runs = lifecycle_table(events)
    first_reports = progress.groupBy("run_id").agg(F.min("timestamp").alias("_first_report"))
    runs = runs.join(first_reports, "run_id", "left").withColumn(
        "start_time", F.coalesce("started_at", "_first_report")).where(
        F.col("start_time").isNotNull())
    prev_state = (F.when(F.col("status") == "failed", failure_decision(F.col("exception")))
                  .otherwise(F.col("status")))
    order = Window.partitionBy("query_id").orderBy("start_time", "run_id")
    return runs.select(
        "run_id", "query_id",
        F.row_number().over(order).cast("int").alias("attempt"),
        "start_time",
        F.lag("run_id").over(order).alias("prev_run_id"),
        F.lag(prev_state).over(order).alias("prev_status"),
        seconds_between(F.col("start_time"), F.lag("terminated_at").over(order))
        .alias("gap_seconds"),
    )


def lifecycle_messages(progress: DataFrame, events: DataFrame) -> DataFrame:
    """A log line per run start, per measured batch and per run end."""
    events = events.dropDuplicates()
    names = (events.where(F.col("event") == "started").groupBy("run_id")
             .agg(F.max_by("query_name", "timestamp").alias("_name")))
    shown = F.coalesce(F.col("_name"), F.lit("None"))
    marked = events.where(F.col("event").isin("started", "terminated")).join(
        names, "run_id", "left")
    lifecycle_lines = marked.select(
        "run_id", F.col("event").alias("kind"), F.lit(None).cast("bigint").alias("batch_id"),
        F.col("timestamp").alias("event_time"),
        F.concat(shown, F.lit(" ["), F.col("query_id"), F.lit("] "), F.col("event"))
        .alias("message"))
    measured = with_metric(reduce_reports(progress)).where("has_metric")
    batch_lines = measured.select(
        "run_id", F.lit("progress").alias("kind"), "batch_id",
        F.col("timestamp").alias("event_time"),
        F.concat(F.col("cnt").cast("string"), F.lit(" rows were processed")).alias("message"))
    return lifecycle_lines.unionByName(batch_lines)


def run_error_counts(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Log records, errors and exceptions emitted during each run.

    A record belongs to a run of its query when its time lies between the
    run's start and end (no end while running).  The run table has one row
    per run and is broadcast after a size check; the log table is never
    shuffled by query, so a query that writes most records costs no skew.
    Repeated deliveries collapse per (run, record) after the join.
    """
    runs = lifecycle_table(events).where(F.col("started_at").isNotNull()).select(
        "run_id", F.col("query_id").alias("_qid"), "started_at", "terminated_at")
    records = logs.where(F.col("query_id").isNotNull()).select(
        "record_id", "query_id", "timestamp", "level_no",
        F.col("exception.type").alias("_etype"))
    # A run meets only records of the days it covers, so a query with many runs
    # doesn't compare each of its records with all of them.
    last = records.agg(F.max("timestamp")).first()[0]
    end = F.greatest("started_at", F.least(F.coalesce("terminated_at", F.lit(last)), F.lit(last)))
    days = runs.withColumn("_day", F.explode(F.sequence(
        F.to_date("started_at"), F.to_date(end), F.expr("INTERVAL 1 DAY"))))
    inside = ((F.col("timestamp") >= F.col("started_at"))
              & (F.col("terminated_at").isNull() | (F.col("timestamp") <= F.col("terminated_at"))))
    # Copies of a record are identical, so collapsing matched (run, record) pairs
    # equals deduplicating first, and fewer records are shuffled.
    matched = (records.withColumn("_day", F.to_date("timestamp"))
               .join(days.withColumnRenamed("_qid", "query_id"), ["query_id", "_day"]).where(inside)
               .dropDuplicates(["run_id", "record_id"]))
    counts = matched.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("level_no") >= 40, F.lit(1))).alias("errors"),
        F.count("_etype").alias("exceptions"))
    return runs.join(counts, "run_id", "left").select(
        "run_id", F.col("_qid").alias("query_id"),
        F.coalesce(F.col("records"), F.lit(0)).alias("records"),
        F.coalesce(F.col("errors"), F.lit(0)).alias("errors"),
        F.coalesce(F.col("exceptions"), F.lit(0)).alias("exceptions"))


def failed_run_last_error(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Each failed run with the last error its query logged before the run ended.

    Errors and run ends are put in one order per query and hour, where each
    end finds the error before it.  An end whose hour holds none takes the
    last error of an earlier hour, found among one row per hour, so the
    errors of a busy query never meet in one task.
    """
    runs = lifecycle_table(events).where(
        F.col("terminated_at").isNotNull() & F.col("exception").isNotNull()).select(
        "run_id", "query_id", failure_decision(F.col("exception")).alias("decision"),
        "terminated_at")
    errors = logs.where((F.col("level_no") >= 40) & F.col("query_id").isNotNull()).select(
        "query_id", F.col("timestamp").alias("_at"), F.lit(False).alias("_end"),
        F.struct("timestamp", "record_id", "logger_name", "message",
                 F.col("exception.type").alias("exception_type")).alias("_error"))
    ends = runs.select("*", F.col("terminated_at").alias("_at"), F.lit(True).alias("_end"))
    hour = F.date_trunc("hour", "_at")

    def last_before(partition: list, rows: DataFrame) -> DataFrame:
        order = Window.partitionBy(*partition).orderBy(
            "_at", "_end", F.col("_error.record_id")).rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("_error", F.last("_error", ignorenulls=True).over(order)).where("_end")

    in_hour = last_before(["query_id", hour], errors.unionByName(ends, allowMissingColumns=True))
    hourly = errors.groupBy("query_id", hour.alias("_hour")).agg(
        F.max_by("_error", F.struct("_error.timestamp", "_error.record_id")).alias("_error")).select(
        "query_id", F.col("_error.timestamp").alias("_at"), F.lit(False).alias("_end"), "_error")
    found = last_before(["query_id"], in_hour.unionByName(hourly, allowMissingColumns=True))
    return found.select(
        "run_id", "query_id", "decision", "terminated_at", "_error.record_id",
        "_error.logger_name", "_error.message", "_error.exception_type",
        seconds_between(F.col("terminated_at"), F.col("_error.timestamp")).alias("seconds_before"))


def query_uptime_daily(progress: DataFrame, events: DataFrame) -> DataFrame:
    """Seconds and share of each UTC day a query was up; overlapping runs count once.

    A run without an end counts up to its latest report.  Runs are cut at
    midnight first, so only the runs of one query and day are put in order.
    """
    last_reports = progress.groupBy("run_id").agg(F.max("timestamp").alias("_last"))
    runs = (lifecycle_table(events).join(last_reports, "run_id", "left")
            .select("run_id", "query_id", F.unix_micros("started_at").alias("_from"),
                    F.unix_micros(F.coalesce("terminated_at", "_last")).alias("_to"))
            .where(F.col("_from") < F.col("_to")))
    day = 86_400_000_000
    days = F.sequence(F.floor(F.col("_from") / day), F.floor((F.col("_to") - 1) / day))
    cut = (runs.withColumn("_day", F.explode(days))
           .withColumn("_from", F.greatest("_from", F.col("_day") * day))
           .withColumn("_to", F.least("_to", (F.col("_day") + 1) * day)))
    before = Window.partitionBy("query_id", "_day").orderBy("_from", "_to", "run_id").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = F.greatest("_from", F.max("_to").over(before))
    up = F.sum("_new") / 1e6
    return (cut.withColumn("_new", F.greatest(F.col("_to") - covered, F.lit(0)))
            .groupBy("query_id", F.date_from_unix_date(F.col("_day").cast("int")).alias("date"))
            .agg(up.alias("up_seconds"), (up / 86400).alias("uptime"),
                 F.count_distinct("run_id").alias("runs")))
