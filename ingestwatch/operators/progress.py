"""Progress reports of streaming queries as a table.

A captured progress report is one row of ``query_progress``.  Capture is
best effort: a report may be captured twice, late, or with a twin that
differs (a rerun that found nothing new reuses the batch id).  Every job
here first reduces the captures to one report per ``(run_id, batch_id)``:
of differing captures it keeps the one carrying the ``metric``
observation, then the one received last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestwatch.functions.text import TABLE_SUFFIX, current_user_table_name, sanitize_identifier
from ingestwatch.functions.time import format_mdy, format_ydm, hour_start

#: Name of the observation every measured stream publishes.
METRIC = "metric"

#: Constant labels of the audit record.
AUDIT_APPLICATION = "observability_streaming_query"
AUDIT_CLUSTER_FEATURE = "photon_predictive_io"


def named_metric(observed: Column, name: str = METRIC) -> Column:
    """The first observation in ``observed`` named exactly ``name``, or null."""
    return F.get(F.filter(observed, lambda m: m["name"] == F.lit(name)), 0)


def has_metric(observed: Column, name: str = METRIC) -> Column:
    return F.coalesce(F.exists(observed, lambda m: m["name"] == F.lit(name)), F.lit(False))


def reduce_reports(progress: DataFrame) -> DataFrame:
    """One report per (run_id, batch_id), preferring the measured, then latest.

    The ranking is a window over the report key; Spark plans a partial
    group limit before the shuffle, so repeated captures are dropped on
    the map side.
    """
    order = Window.partitionBy("run_id", "batch_id").orderBy(
        has_metric(F.col("observed_metrics")).desc(), F.col("received_at").desc())
    return (progress
            .withColumn("_pick", F.row_number().over(order))
            .where(F.col("_pick") == 1)
            .drop("_pick"))


def with_metric(reports: DataFrame, name: str = METRIC) -> DataFrame:
    """Add ``cnt`` and ``avg_value`` of the named observation (null without one)."""
    m = named_metric(F.col("observed_metrics"), name)
    return (reports.withColumn("_m", m)
            .withColumn("has_metric", F.col("_m").isNotNull())
            .withColumn("cnt", F.col("_m.cnt"))
            .withColumn("avg_value", F.col("_m.avg_value"))
            .drop("_m"))


def progress_table(progress: DataFrame) -> DataFrame:
    """The flat progress table: one row per run and batch."""
    reports = with_metric(reduce_reports(progress))
    return reports.select(
        "query_id", "run_id", "query_name", "batch_id", "timestamp", "num_input_rows",
        "processed_rows_per_second",
        F.col("duration_ms.trigger_execution").alias("trigger_ms"),
        F.get(F.col("sources"), 0)["description"].alias("source_description"),
        F.col("sink.description").alias("sink_description"),
        F.col("cnt").alias("metric_cnt"),
        F.col("avg_value").alias("metric_avg_value"),
    )


def batch_metrics(progress: DataFrame, name: str = METRIC) -> DataFrame:
    """The named observation of every micro-batch that carries one."""
    reports = with_metric(reduce_reports(progress), name)
    return (reports.where("has_metric")
            .select("query_id", "run_id", "batch_id", "timestamp", "cnt", "avg_value"))


def run_totals_of(measured: DataFrame) -> DataFrame:
    """Totals per run from rows of (run_id, query_id, has_metric, cnt, avg_value).

    total_rows sums ``cnt`` of every measured batch; num_batches and the
    unweighted mean only count batches with a mean (an empty batch has
    none); the weighted mean is sum(cnt * avg) / sum(cnt) over those.
    """
    measured_avg = F.col("has_metric") & F.col("avg_value").isNotNull()
    return measured.groupBy("run_id").agg(
        F.max("query_id").alias("query_id"),
        F.coalesce(F.sum(F.when(F.col("has_metric"), F.col("cnt"))), F.lit(0)).cast("bigint")
         .alias("total_rows"),
        F.count(F.when(measured_avg, F.lit(1))).alias("num_batches"),
        F.coalesce(F.avg(F.when(measured_avg, F.col("avg_value"))), F.lit(0.0))
         .alias("overall_avg_value"),
        F.try_divide(
            F.sum(F.when(measured_avg, F.col("cnt") * F.col("avg_value"))),
            F.sum(F.when(measured_avg, F.col("cnt"))).cast("double"),
        ).alias("weighted_avg_value"),
    )


def run_totals(progress: DataFrame) -> DataFrame:
    """Rows, batches, mean of batch means and row-weighted mean per run."""
    measured = with_metric(reduce_reports(progress))
    return run_totals_of(measured).select(
        "run_id", "query_id", "total_rows", "num_batches", "overall_avg_value",
        "weighted_avg_value")


#: Measured batches per block of the blocked running sums.
RUNNING_BLOCK = 4096


def running_totals(progress: DataFrame, block: int = RUNNING_BLOCK) -> DataFrame:
    """Each run's counters after every measured batch, in batch order.

    A running sum over one run would put all of that run's batches in one
    task, so it is computed blocked: batches are cut into blocks of
    ``block`` batch ids, each block's sums are aggregated, an offset per
    block is the running sum over the run's earlier blocks (one row per
    block), and the window inside a block adds its own rows.  No task holds
    more than one block of a run, however long the run is.
    """
    measured = (with_metric(reduce_reports(progress)).where("has_metric")
                .select("run_id", "batch_id", "cnt", "avg_value",
                        F.floor(F.col("batch_id") / F.lit(block)).alias("_blk")))
    sums = measured.groupBy("run_id", "_blk").agg(
        F.sum("cnt").alias("_s_cnt"), F.sum("avg_value").alias("_s_avg"),
        F.count("avg_value").alias("_n_avg"))
    before = (Window.partitionBy("run_id").orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select(
        "run_id", "_blk",
        F.coalesce(F.sum("_s_cnt").over(before), F.lit(0)).alias("_o_cnt"),
        F.coalesce(F.sum("_s_avg").over(before), F.lit(0.0)).alias("_o_avg"),
        F.coalesce(F.sum("_n_avg").over(before), F.lit(0)).alias("_o_n"))
    within = (Window.partitionBy("run_id", "_blk").orderBy("batch_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = measured.join(offsets, ["run_id", "_blk"])
    rows = F.col("_o_cnt") + F.coalesce(F.sum("cnt").over(within), F.lit(0))
    means = F.col("_o_n") + F.count("avg_value").over(within)
    total = F.col("_o_avg") + F.coalesce(F.sum("avg_value").over(within), F.lit(0.0))
    return joined.select(
        "run_id", "batch_id",
        rows.cast("bigint").alias("total_rows"),
        means.cast("bigint").alias("num_batches"),
        F.when(means > 0, total / means).otherwise(F.lit(0.0)).alias("overall_avg_value"))


def latest_reports(progress: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The most recent report of each query: greatest timestamp, batch, receipt.

    Only ``columns`` (all, by default) are read and returned beside query_id.

    ``max_by`` is a partial aggregate, so even a query holding a large
    share of all reports is combined on the map side before the shuffle.
    """
    cols = [c for c in columns or progress.columns if c != "query_id"]
    picked = progress.groupBy("query_id").agg(
        F.max_by(F.struct(*cols), F.struct("timestamp", "batch_id", "received_at")).alias("r"))
    return picked.select("query_id", "r.*")


def latest_progress(progress: DataFrame) -> DataFrame:
    return latest_reports(progress, ["run_id", "query_name", "batch_id", "timestamp", "num_input_rows",
                                     "processed_rows_per_second"])


def audit_fields(application: str = AUDIT_APPLICATION,
                 cluster_feature: str = AUDIT_CLUSTER_FEATURE,
                 table_name: Column | str | None = None) -> list[Column]:
    """The ten audit fields of a report, in the audit table's order.

    The record covers one batch only: real totals come from run_totals.
    ``table_name`` defaults to the session user's sanitised name plus
    '_nytaxi'.
    """
    if table_name is None:
        table = current_user_table_name(TABLE_SUFFIX)
    elif isinstance(table_name, str):
        table = F.lit(table_name)
    else:
        table = table_name
    return [
        F.col("num_input_rows").alias("TotalInputRowsCount"),
        F.col("processed_rows_per_second").alias("ProcessedInputRowsPerSecond"),
        F.col("sink.description").alias("InputSink"),
        F.get(F.col("sources"), 0)["description"].alias("InputSources"),
        F.col("timestamp").alias("TimeGenerated"),
        F.lit(application).alias("Application"),
        F.lit(cluster_feature).alias("RequiredClusterfeature"),
        F.col("query_id").alias("JobId"),
        F.col("query_name").alias("JobName"),
        table.alias("CurrentTableName"),
    ]


def audit_records(progress: DataFrame, **labels) -> DataFrame:
    """One audit record per query, from its latest report."""
    return latest_reports(progress).select(*audit_fields(**labels))


def batch_custom_dimensions(progress: DataFrame) -> DataFrame:
    """Per measured batch, the JSON payload exported as custom dimensions."""
    reports = with_metric(reduce_reports(progress)).where("has_metric")
    dims = F.struct(
        F.struct(F.col("avg_value"), F.col("query_name"), F.col("query_id"))
        .alias("custom_dimensions"))
    return reports.select(
        "run_id", "batch_id",
        F.to_json(dims, {"ignoreNullFields": "false"}).alias("payload"))


def observed_input_mismatch(progress: DataFrame) -> DataFrame:
    """Measured batches whose observed count differs from the source's row count."""
    reports = with_metric(reduce_reports(progress)).where("has_metric")
    return (reports.where(F.col("cnt") != F.col("num_input_rows"))
            .select("query_id", "run_id", "batch_id", "num_input_rows", "cnt",
                    (F.col("num_input_rows") - F.col("cnt")).alias("difference")))


def duplicate_captures(progress: DataFrame) -> DataFrame:
    """Per query: rows captured, distinct reports and repeated captures.

    Identical rows are counted by grouping on every column once; the
    second aggregation then works on distinct rows per report key.
    """
    cols = progress.columns
    distinct_rows = progress.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_report = distinct_rows.groupBy("query_id", "run_id", "batch_id").agg(
        F.sum("_n").alias("_captured"), F.count(F.lit(1)).alias("_distinct"))
    return per_report.groupBy("query_id").agg(
        F.sum("_captured").cast("bigint").alias("captured"),
        F.count(F.lit(1)).alias("reports"),
        (F.sum("_captured") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        (F.sum("_captured") - F.sum("_distinct")).cast("bigint").alias("identical_repeats"),
    )


def batch_id_reuse(progress: DataFrame) -> DataFrame:
    """Batch ids of a query reported by two or more runs.

    Repeated captures collapse in the first aggregation (one row per run
    and batch id), so no separate dedup runs.
    """
    empty = (F.col("num_input_rows") == 0) & ~has_metric(F.col("observed_metrics"))
    per_run = progress.groupBy("query_id", "batch_id", "run_id").agg(
        F.max(empty).alias("_empty"))
    return (per_run.groupBy("query_id", "batch_id").agg(
                F.count(F.lit(1)).alias("runs"),
                F.sort_array(F.collect_list("run_id")).alias("run_ids"),
                F.count(F.when(F.col("_empty"), F.lit(1))).alias("empty_reports"))
            .where(F.col("runs") >= 2))


def source_throughput_daily(progress: DataFrame) -> DataFrame:
    """Rows read per source description and UTC day, across all queries."""
    reports = reduce_reports(progress)
    sources = reports.select(
        "query_id", F.to_date("timestamp").alias("date"),
        F.explode("sources").alias("s"))
    return sources.groupBy(F.col("s.description").alias("source_description"), "date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("s.num_input_rows"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count_distinct("query_id").alias("queries"),
    )


def query_throughput_hourly(progress: DataFrame) -> DataFrame:
    """Per query and UTC hour: batches, rows read, mean rate, slowest trigger."""
    reports = reduce_reports(progress)
    return reports.groupBy("query_id", hour_start(F.col("timestamp")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("num_input_rows").cast("bigint").alias("input_rows"),
        F.avg("processed_rows_per_second").alias("avg_processed_rows_per_second"),
        F.max("duration_ms.trigger_execution").alias("max_trigger_ms"),
    )


def batch_latency_percentiles(progress: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile of trigger time per query.

    ``percentile_approx`` keeps a bounded quantile sketch per query and
    merges sketches across partitions, so a query with most of the reports
    never gathers them in one place.  With accuracy 10,000 the rank error
    is at most n / 10,000 and every answer is a value from the data.
    """
    reports = reduce_reports(progress)
    trigger = F.col("duration_ms.trigger_execution")
    q = F.percentile_approx(trigger, [0.5, 0.95, 0.99], accuracy)
    return (reports.groupBy("query_id")
            .agg(F.count(trigger).alias("reports"), q.alias("_q"))
            .select("query_id", "reports",
                    F.get("_q", 0).cast("bigint").alias("p50_ms"),
                    F.get("_q", 1).cast("bigint").alias("p95_ms"),
                    F.get("_q", 2).cast("bigint").alias("p99_ms")))


def throughput_anomalies(progress: DataFrame, z_max: float = 3.0) -> DataFrame:
    """Batches whose processing rate lies more than ``z_max`` deviations off.

    The per-query mean and population deviation are aggregated first and
    joined back; the aggregate has one row per query and is broadcast
    after a size check, so a dominant query never lands in one task.
    """
    rate = F.col("processed_rows_per_second")
    rated = reduce_reports(progress).where(rate.isNotNull())
    stats = rated.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(rate).alias("mean_rate"),
        F.stddev_pop(rate).alias("stddev_rate"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("stddev_rate") > 0))
    joined = rated.join(stats, "query_id")
    z = (rate - F.col("mean_rate")) / F.col("stddev_rate")
    return (joined.withColumn("z", z)
            .where(F.abs(F.col("z")) > F.lit(z_max))
            .select("query_id", "run_id", "batch_id", "processed_rows_per_second",
                    "mean_rate", "stddev_rate", "z"))


def format_timestamps(progress: DataFrame) -> DataFrame:
    """Each report time in the year-day-month and month-first text layouts."""
    times = progress.select("run_id", "batch_id", "timestamp").dropDuplicates()
    return times.select("run_id", "batch_id", "timestamp",
                        format_ydm(F.col("timestamp")).alias("ydm_text"),
                        format_mdy(F.col("timestamp")).alias("mdy_text"))


def query_table_names(progress: DataFrame, suffix: str = TABLE_SUFFIX) -> DataFrame:
    """A safe table name for every distinct query name."""
    names = progress.select("query_name").where(F.col("query_name").isNotNull()).distinct()
    return names.select("query_name",
                        sanitize_identifier(F.col("query_name"), suffix).alias("table_name"))


#: A report captured more than this many seconds after its trigger is late.
LATE_CAPTURE_SECONDS = 3600.0


def capture_delay(progress: DataFrame, late_seconds: float = LATE_CAPTURE_SECONDS) -> DataFrame:
    """Per query: how long after the trigger its reports were captured.

    Every distinct capture counts (the delay of a repeated capture is its
    own); the delay is received_at - timestamp in seconds.
    """
    captures = progress.dropDuplicates()
    delay = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return captures.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        F.count(F.when(delay > F.lit(late_seconds), F.lit(1))).alias("late_captures"))


def commit_log(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(query_id, batch_id, committed_at) of the batches that a checkpoint lists as committed."""
    commits = spark.read.format("binaryFile").load(f"{checkpoint.rstrip('/')}/commits").select(
        F.element_at(F.split("path", "/"), -1).try_cast("long").alias("batch_id"),
        F.col("modificationTime").alias("committed_at"))
    query_id = spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]
    return commits.where("batch_id IS NOT NULL").select(F.lit(query_id).alias("query_id"), "batch_id", "committed_at")


def progress_capture_gaps(commits: DataFrame, reports: DataFrame) -> DataFrame:
    """Runs of committed batches whose progress reports were never captured.

    Missed batches are joined to gaps within blocks of batch ids first, so a
    query that missed very many isn't sorted in one task.
    """
    reports = reports.select("query_id", "batch_id", "timestamp", "received_at").distinct()
    covers = ["query_id", "batch_id"]
    missed = (commits.select(*covers, "committed_at").distinct().alias("c")
              .join(reports.alias("r"), (F.col("c.query_id") == F.col("r.query_id"))
                    & (F.col("c.batch_id") == F.col("r.batch_id")) & (F.col("r.timestamp") <= F.col("c.committed_at"))
                    & (F.col("c.committed_at") <= F.col("r.received_at")), "left_anti")
              .groupBy(*covers).agg(F.min("committed_at").alias("first_at"), F.max("committed_at").alias("last_at")))
    block = F.floor(F.col("batch_id") / RUNNING_BLOCK).alias("block")
    within = F.row_number().over(Window.partitionBy("query_id", "block").orderBy("batch_id"))

    def gaps(rows: DataFrame, first: str, last: str, *by: str) -> DataFrame:
        return rows.groupBy("query_id", *by).agg(
            F.min(first).alias("first_batch_id"), F.max(last).alias("last_batch_id"),
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).drop(*by)

    parts = gaps(missed.select("*", block).withColumn("run", F.col("batch_id") - within), "batch_id", "batch_id", "block", "run")
    order = Window.partitionBy("query_id").orderBy("first_batch_id")
    opens = F.coalesce(F.col("first_batch_id") > F.lag("last_batch_id").over(order) + 1, F.lit(True))
    joined = gaps(parts.withColumn("opens", opens.cast("int")).withColumn("gap", F.sum("opens").over(order)),
                  "first_batch_id", "last_batch_id", "gap")
    return joined.select("query_id", "first_batch_id", "last_batch_id",
                         (F.col("last_batch_id") - F.col("first_batch_id") + 1).alias("missed_batches"),
                         F.col("first_at").alias("first_committed_at"), F.col("last_at").alias("last_committed_at"))
