"""Application log records: dedup, severity, routing and summaries.

``log_records`` is the exported application log.  Records are delivered at
least once, so a record id may appear more than once (always as identical
copies); every job except the plain severity filter first keeps one row
per record id.  Copies are identical, so a filter may run before the dedup (and then
reaches the scan).  Routing sends each record to exactly one destination: its
custom audit stream when it names one, 'exceptions' when it carries an
exception with a type, else 'traces'.  Asking for exception info without
an exception does not make a record an exception.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestwatch.functions.shipping import ship_by_value
from ingestwatch.functions.text import level_label, level_name_agrees
from ingestwatch.functions.time import hour_start

ship_by_value(__name__)

INFO = 20
ERROR = 40

#: Logging properties lifted to columns, as (column, property key).
PROPERTY_COLUMNS = [
    ("notebook_name", "notebook_name"),
    ("ingest_status", "ingest_status"),
    ("level", "level"),
    ("read_files_error", "read_files_error"),
    ("display_error", "display_error"),
    ("cell_name", "cell_name"),
]

EXPORT_COLUMNS = ["record_id", "destination", "date", "timestamp", "logger_name", "level_no",
                  "message", "exception_type", "exception_message"]


def dedup_records(logs: DataFrame) -> DataFrame:
    """One row per record id; copies of a record are identical."""
    return logs.dropDuplicates(["record_id"])


def is_exception(exception: Column) -> Column:
    return exception.isNotNull() & exception["type"].isNotNull()


def destination(stream_name: Column, exception: Column) -> Column:
    """Where a record goes: its custom stream, 'exceptions' or 'traces'."""
    return (F.when(stream_name.isNotNull(), stream_name)
            .when(is_exception(exception), F.lit("exceptions"))
            .otherwise(F.lit("traces")))


def severity_filter(logs: DataFrame, min_level: int = INFO) -> DataFrame:
    """Rows at or above ``min_level`` by number; the written name is ignored.

    The comparison is pushed into the Parquet scan.
    """
    return (logs.where(F.col("level_no") >= F.lit(min_level))
            .select("record_id", "timestamp", "logger_name", "level_no", "message"))


def route_logs(logs: DataFrame) -> DataFrame:
    return dedup_records(logs).select(
        "record_id", destination(F.col("stream_name"), F.col("exception")).alias("destination"))


def export_rows(records: DataFrame, min_level: int = INFO) -> DataFrame:
    """Records at ``min_level`` and above in export layout, with destination and day."""
    return records.where(F.col("level_no") >= F.lit(min_level)).select(
        "record_id",
        destination(F.col("stream_name"), F.col("exception")).alias("destination"),
        F.to_date("timestamp").alias("date"),
        "timestamp", "logger_name", "level_no", "message",
        F.when(is_exception(F.col("exception")), F.col("exception.type")).alias("exception_type"),
        F.when(is_exception(F.col("exception")), F.col("exception.message"))
        .alias("exception_message"),
    )


def log_export(logs: DataFrame, min_level: int = INFO) -> DataFrame:
    """Records at ``min_level`` and above, once each, in export layout.

    Copies of a record are identical, so the level filter runs before the
    dedup: it reaches the Parquet scan and only kept records are shuffled.
    """
    kept = logs.where(F.col("level_no") >= F.lit(min_level))
    return export_rows(dedup_records(kept), min_level)


def write_log_export(rows: DataFrame, path: str) -> None:
    """Append export rows, one folder per destination and day.

    The rebalance hint lets adaptive execution split a destination-day that
    holds most records over several tasks and merge small ones, so file
    sizes stay even.
    """
    (rows.hint("rebalance", "destination", "date")
     .write.mode("append").partitionBy("destination", "date").parquet(path))


def silent_loggers(logs: DataFrame, as_of_micros: int | None = None) -> DataFrame:
    """Loggers that have been silent for longer than between any two of their records.

    ``as_of_micros`` (microseconds since 1970 UTC) defaults to the time of the
    latest record.  Pauses are taken within each day first and then between
    days, so a busy logger is spread over its days.
    """
    if as_of_micros is None:
        as_of_micros = logs.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0
    at = F.unix_micros("timestamp")
    records = dedup_records(logs.where(at <= as_of_micros)).select(
        "logger_name", F.to_date("timestamp").alias("date"), at.alias("at"))
    day = Window.partitionBy("logger_name", "date").orderBy("at")
    days = records.withColumn("pause", F.col("at") - F.lag("at").over(day)).groupBy("logger_name", "date").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("pause").alias("pause"))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("logger_name").orderBy("date"))
    loggers = days.withColumn("between", between).groupBy("logger_name").agg(
        F.sum("n").alias("records"), F.max("last").alias("last"), F.max(F.greatest("pause", "between")).alias("pause"))
    silence = F.lit(as_of_micros) - F.col("last")
    return loggers.where(silence > F.col("pause")).select(
        "logger_name", "records", F.timestamp_micros("last").alias("last_seen"),
        (F.col("pause") / 1e6).alias("longest_pause_seconds"), (silence / 1e6).alias("silent_seconds"))


def error_rate_by_logger(logs: DataFrame) -> DataFrame:
    """Per logger and UTC hour: records, errors, exceptions and error rate."""
    records = dedup_records(logs)
    return (records.groupBy("logger_name", hour_start(F.col("timestamp")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("level_no") >= ERROR, F.lit(1))).alias("errors"),
                 F.count(F.when(is_exception(F.col("exception")), F.lit(1))).alias("exceptions"))
            .withColumn("error_rate", F.col("errors") / F.col("records")))


def exception_top_types(logs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent exception types of each UTC day.

    Counts are aggregated per (day, type) first, so the ranking window only
    sees one row per type and day.
    """
    records = dedup_records(logs.where(is_exception(F.col("exception"))))
    counts = records.groupBy(F.to_date("timestamp").alias("date"),
                             F.col("exception.type").alias("exception_type")).agg(
        F.count(F.lit(1)).alias("records"))
    order = Window.partitionBy("date").orderBy(F.col("records").desc(), F.col("exception_type"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("date", "rank", "exception_type", "records"))


def log_level_daily(logs: DataFrame) -> DataFrame:
    """Records per UTC day and level, and how many name a different level."""
    records = dedup_records(logs)
    agrees = level_name_agrees(F.col("level_name"), F.col("level_no"))
    return records.groupBy(F.to_date("timestamp").alias("date"),
                           level_label(F.col("level_no")).alias("level")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~agrees, F.lit(1))).alias("mismatched_names"))


def property_value(properties: Column, key: str) -> Column:
    """Value of the last property named exactly ``key``, or null."""
    matching = F.filter(properties, lambda p: p["key"] == F.lit(key))
    return F.try_element_at(matching, F.lit(-1))["value"]


def log_property_columns(logs: DataFrame) -> DataFrame:
    records = dedup_records(logs)
    return records.select("record_id", *[
        property_value(F.col("properties"), key).alias(column)
        for column, key in PROPERTY_COLUMNS])


def top_frame(stack: Column) -> Column:
    """The first stack line starting with 'at ' (after leading white space), without it."""
    lines = F.split(stack, "\n")
    frames = F.filter(lines, lambda line: F.regexp_replace(line, r"^\s+", "").startswith("at "))
    first = F.get(frames, 0)
    return F.regexp_replace(F.regexp_replace(first, r"^\s*at ", ""), r"^\s+|\s+$", "")


def exception_signatures(logs: DataFrame) -> DataFrame:
    """Exceptions grouped by type and top frame, with spread and sightings."""
    records = dedup_records(logs.where(is_exception(F.col("exception"))))
    return records.groupBy(F.col("exception.type").alias("exception_type"),
                           top_frame(F.col("exception.stack")).alias("top_frame")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("logger_name").alias("loggers"))


#: What differs between messages of one pattern, as (regular expression, placeholder), in order.
PATTERN_PARTS = [("[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}", "<id>"), ("[0-9]+", "<n>")]


def log_message_patterns(logs: DataFrame) -> DataFrame:
    """Messages that differ only in ids and numbers, with counts, loggers and sightings."""
    pattern = F.col("message")
    for part, placeholder in PATTERN_PARTS:
        pattern = F.regexp_replace(pattern, part, placeholder)
    return dedup_records(logs).groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("level_no") >= ERROR, F.lit(1))).alias("errors"),
        F.count_distinct("logger_name").alias("loggers"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def error_incidents(logs: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Each logger's errors grouped into incidents that ``gap_hours`` of quiet end.

    Errors in one cell of time as long as the gap always belong together, so
    they are aggregated first.  Only those cells, a few a day however many
    errors there are, are then put in order to find the pauses.
    """
    gap = int(gap_hours * 3_600_000_000)
    at = F.unix_micros("timestamp")
    errors = dedup_records(logs.where(F.col("level_no") >= ERROR))
    cells = errors.groupBy("logger_name", F.floor(at / gap).alias("cell")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("errors"),
        F.collect_set("exception.type").alias("types"))
    order = Window.partitionBy("logger_name").orderBy("cell")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = F.when(pause <= gap, F.lit(0)).otherwise(F.lit(1))
    return (cells.withColumn("starts", starts)
            .withColumn("incident", F.sum("starts").over(order))
            .groupBy("logger_name", "incident")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                 F.sum("errors").alias("errors"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("types"))))
                 .alias("exception_types"))
            .drop("incident"))


# A message that may hold a printed custom_dimensions mapping: checked in
# the JVM so only candidates reach the Python parser.
CUSTOM_DIMENSIONS_SHAPE = r"""^\s*\{\s*['"]custom_dimensions['"]\s*:"""

_DIMENSIONS_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("query_id", T.StringType()),
])


def _scalar_ok(value) -> bool:
    return value is None or (isinstance(value, (int, float, str)) and not isinstance(value, bool))


def _read_dimensions(message: str):
    """Parse one printed mapping; (ok, avg_value, query_name, query_id)."""
    try:
        outer = ast.literal_eval(message.strip())
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return (False, None, None, None)
    if not (isinstance(outer, dict) and list(outer) == ["custom_dimensions"]):
        return (False, None, None, None)
    dims = outer["custom_dimensions"]
    if not isinstance(dims, dict) or not all(
            isinstance(k, str) and _scalar_ok(v) for k, v in dims.items()):
        return (False, None, None, None)

    def number(v):
        try:
            return float(v) if isinstance(v, (int, float)) else None
        except OverflowError:  # a whole number beyond every double
            return None

    def text(v):
        return v if isinstance(v, str) else (None if v is None else str(v))

    return (True, number(dims.get("avg_value")), text(dims.get("query_name")),
            text(dims.get("query_id")))


@F.pandas_udf(_DIMENSIONS_TYPE)
def parse_custom_dimensions(messages: pd.Series) -> pd.DataFrame:
    """Arrow-batched parser of printed Python mappings (literals only, no eval)."""
    parsed = [_read_dimensions(m) if isinstance(m, str) else (False, None, None, None)
              for m in messages]
    return pd.DataFrame(parsed, columns=["ok", "avg_value", "query_name", "query_id"])


def custom_dimension_records(logs: DataFrame) -> DataFrame:
    """Metric values recovered from messages that print a custom_dimensions mapping."""
    candidates = dedup_records(logs.where(F.col("message").rlike(CUSTOM_DIMENSIONS_SHAPE)))
    parsed = candidates.select("record_id", "logger_name",
                               parse_custom_dimensions(F.col("message")).alias("d"))
    return parsed.where(F.col("d.ok")).select(
        "record_id", "logger_name", "d.avg_value", "d.query_name", "d.query_id")
