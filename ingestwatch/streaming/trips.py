"""Incremental trip ingest: file stream, schema evolution, dedup and counts.

The evolving ingest reads landed trip lines oldest file first, parses each
line against the *stored schema* (the declared trip fields seen so far)
and appends the rows to the target table under a named query with a
checkpoint, observing a row count on every micro-batch.  A guard fails the
micro-batch when a line carries a declared field the stored schema lacks;
nothing of that batch is committed.  The driver loop then widens the
stored schema (a new version) and restarts on the same checkpoint, so the
failed batch runs again with the new column and no row is lost or
repeated.  Any other failure stops the loop and is re-raised.  Older rows
read as null in the new columns (Parquet schema merging).
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ingestwatch.functions.text import current_user_table_name
from ingestwatch.operators import trips
from ingestwatch.operators.lifecycle import NEW_FIELD_MARKER, USER_RAISED_MARKER
from ingestwatch.session import STATE_STORE
from ingestwatch.sources import status
from ingestwatch.streaming.capture import ProgressRecorder, observed_batches
from ingestwatch.streaming.sources import landed_lines

METRIC = "metric"
_NEW_FIELDS = re.compile(NEW_FIELD_MARKER + r": new fields \[([^\]]*)\]")


# -- stored schema ---------------------------------------------------------------

#: Layout of the stored-schema table: one row per version.
SCHEMA_VERSIONS = "version int, fields array<string>, schema string"


def stored_fields(spark: SparkSession, schema_dir: str) -> tuple[int, list[str]]:
    """(version, declared top-level fields) of the latest stored schema; (0, []) if none.

    The versions are a small append-only JSON table read through Spark, so
    the folder can live on any file system the cluster reaches.
    """
    try:
        versions = spark.read.schema(SCHEMA_VERSIONS).json(schema_dir)
        latest = versions.agg(F.max_by(F.struct("version", "fields"), "version")).first()[0]
    except AnalysisException:
        return 0, []
    if latest is None:
        return 0, []
    return int(latest["version"]), list(latest["fields"])


def store_fields(spark: SparkSession, schema_dir: str, version: int, fields: list[str]) -> None:
    """Append schema version ``version`` (declared field order is kept)."""
    ordered = [f for f in trips.TRIP_FIELD_NAMES if f in set(fields)]
    schema = T.StructType([T.StructField(n, t) for n, t in trips.TRIP_FIELDS if n in ordered])
    row = spark.createDataFrame([(version, ordered, schema.json())], SCHEMA_VERSIONS)
    row.coalesce(1).write.mode("append").json(schema_dir)


#: Layout of an inferred-schema table: one row per version.
INFERRED_VERSIONS = "version int, fields array<struct<field:string,data_type:string>>, schema string"


def store_inferred_schema(spark: SparkSession, inferred: DataFrame, schema_dir: str) -> int:
    """Store an inferred (field, data_type) table as the next schema version.

    The schema has one row per field and is brought to the driver to build
    the ``StructType``.
    Returns the version written; a later run reads the latest version.
    """
    rows = inferred.orderBy("field").collect()
    fields = [(r.field, r.data_type) for r in rows]
    try:
        previous = spark.read.schema(INFERRED_VERSIONS).json(schema_dir).agg(
            F.max("version")).first()[0] or 0
    except AnalysisException:
        previous = 0
    version = previous + 1
    struct = trips.schema_from_fields(fields)
    (spark.createDataFrame([(version, fields, struct.json())], INFERRED_VERSIONS).coalesce(1)
     .write.mode("append").json(schema_dir))
    return version


def inferred_fields(spark: SparkSession, schema_dir: str) -> DataFrame:
    """The latest stored inferred schema as (field, data_type) rows."""
    versions = spark.read.schema(INFERRED_VERSIONS).json(schema_dir)
    return versions.agg(F.max_by("fields", "version").alias("fields")).select(F.inline("fields"))


def latest_inferred_schema(spark: SparkSession, schema_dir: str) -> T.StructType | None:
    """The latest stored inferred schema, or None when none was stored."""
    try:
        latest = spark.read.schema(INFERRED_VERSIONS).json(schema_dir).agg(
            F.max_by("schema", "version")).first()[0]
    except AnalysisException:
        return None
    return None if latest is None else T.StructType.fromJson(json.loads(latest))


# -- parsing a stream of lines -----------------------------------------------------

def parse_lines(lines: DataFrame, known: list[str] | None = None, guard: bool = True
                ) -> DataFrame:
    """Parse raw lines against the stored fields, by the rules of the batch load.

    Lines that are not one JSON object drop out.  With ``guard`` a line with a
    declared field outside ``known`` fails the micro-batch; the failure text
    names the marker and the new fields, so the driver can tell a schema
    change from any other failure.
    """
    known = list(trips.TRIP_FIELD_NAMES) if known is None else known
    parsed = trips.classify_lines(lines, only_loaded=True, known=known)
    if guard:
        message = F.concat(F.lit(f"{NEW_FIELD_MARKER}: new fields ["), F.array_join("new_fields", ","), F.lit("]"))
        parsed = parsed.where(F.when(F.size("new_fields") == 0, F.lit(True)).otherwise(F.raise_error(message)))
    return parsed.select("file_name", "line_number", *trips.trip_values(fields=known), "file_modified")


def observe_batch(rows: DataFrame, known: list[str]) -> DataFrame:
    """Publish the row count and mean fare of each micro-batch as ``metric``."""
    fare = F.col("fare_amount") if "fare_amount" in known else F.lit(None).cast("double")
    return rows.observe(METRIC, F.count(F.lit(1)).alias("cnt"), F.avg(fare).alias("avg_value"))


def is_new_field_failure(text: str) -> bool:
    return USER_RAISED_MARKER in text and NEW_FIELD_MARKER in text


def new_fields_of(text: str) -> list[str]:
    match = _NEW_FIELDS.search(text)
    return [f for f in match.group(1).split(",") if f] if match else []


# -- the evolving ingest -------------------------------------------------------------

#: A micro-batch may hold a single small file whose lines take long to parse, so parts of
#: this size already get a task of their own.  A file source looks it up in every batch.
SMALL_SPLITS = {"spark.sql.files.openCostInBytes": "256k"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass
class IngestResult:
    restarts: int = 0
    schema_version: int = 0
    fields: list[str] = field(default_factory=list)
    rows: int = 0
    recorder: ProgressRecorder = field(default_factory=ProgressRecorder)


@dataclass
class TripIngest:
    """Where one incremental trip ingest keeps its state.

    ``target`` holds the rows, ``checkpoint`` the stream's offsets and
    commits, ``schema_dir`` the versions of the stored schema.  The three
    belong together: a new checkpoint must never meet old output.
    """

    landing: str
    target: str
    checkpoint: str
    schema_dir: str
    query_name: str = "trip_ingest"
    files_per_batch: int | None = None
    max_restarts: int = 20
    status_log: str | None = None

    def start(self, spark: SparkSession, known: list[str]):
        lines = observe_files(landed_lines(spark, self.landing, self.files_per_batch))
        rows = parse_lines(lines, known)
        rows = observe_batch(rows, known).drop("file_modified")
        return (rows.writeStream.format("parquet")
                .queryName(self.query_name)
                .option("path", self.target)
                .option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True)
                .outputMode("append")
                .start())

    def run(self, spark: SparkSession, initial_fields: list[str] | None = None) -> IngestResult:
        """Load every landed file not yet loaded, restarting on new fields."""
        version, known = stored_fields(spark, self.schema_dir)
        if version == 0:
            known = list(initial_fields if initial_fields is not None else trips.BASE_FIELDS)
            version = 1
            store_fields(spark, self.schema_dir, version, known)
        result = IngestResult(schema_version=version, fields=known)
        while True:
            try:
                with settings(spark, SMALL_SPLITS):
                    result.recorder.watch(self.start(spark, known))
            except StreamingQueryException as exc:
                text = str(exc)
                added = [f for f in new_fields_of(text) if f not in known]
                if (is_new_field_failure(text) and added
                        and result.restarts < self.max_restarts):
                    known = [f for f in trips.TRIP_FIELD_NAMES if f in set(known) | set(added)]
                    version += 1
                    store_fields(spark, self.schema_dir, version, known)
                    result.restarts += 1
                    result.schema_version, result.fields = version, known
                    self._log(spark, "info", f"new fields {added}; restarting with schema "
                              f"version {version}")
                    continue
                self._log(spark, "error", f"trip ingest failed: {text}", exc)
                raise
            break
        result.rows = sum(m["cnt"] or 0 for m in observed_batches(result.recorder, METRIC))
        self._log(spark, "info", f"trip ingest loaded {result.rows} rows", rows=result.rows)
        return result

    def _log(self, spark, level, message, exc=None, rows=None):
        if self.status_log:
            status.write_status(spark, self.status_log, status.status_record(
                level, message, logger="ingest.trips", exception=exc,
                properties={"ingest_status": "failed" if level == "error" else "success",
                            "query_name": self.query_name,
                            **({"rows": str(rows)} if rows is not None else {})}))


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The target table with every declared column, older rows null in new ones."""
    df = spark.read.option("mergeSchema", "true").parquet(target)
    cols = []
    for name in trips.TRIP_COLUMNS:
        if name in df.columns:
            cols.append(F.col(name))
        else:
            kind = dict(trips.TRIP_FIELDS).get(name, T.StringType())
            if name in (trips.PICKUP, trips.DROPOFF):
                kind = T.TimestampType()
            cols.append(F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


GENERATIONS = "seq long, generation string"


def full_refresh(spark: SparkSession, root: str, landing: str, table_name: str | None = None,
                 **options) -> str:
    """Replace the trip target by a reload of every landed file; return the table's name.

    ``table_name`` defaults to the name made from the current user's.  Output,
    checkpoint and stored schema are replaced together: the reload runs in a
    fresh generation folder under ``root`` that holds all three.  After it
    succeeded, the old table is dropped, the name stands for the new output,
    and the generation log under ``root`` names the new folder current.  A new
    checkpoint therefore never meets old output.  The generation before is
    removed as a whole if this process made it.  Folders that other runs made
    are never deleted here: ``retired_generations`` lists them.
    """
    name = table_name or spark.range(1).select(current_user_table_name()).first()[0]
    seq = time.time_ns() // 1000
    generation = f"{root.rstrip('/')}/gen-{seq}-{uuid.uuid4().hex[:8]}"
    fresh = TripIngest(landing=landing, target=f"{generation}/target",
                       checkpoint=f"{generation}/checkpoint",
                       schema_dir=f"{generation}/schema", **options)
    fresh.run(spark)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    # Declared with all columns: older files lack those that appeared later.
    spark.catalog.createTable(name, fresh.target, "parquet", read_target(spark, fresh.target).schema)
    (spark.createDataFrame([(seq, generation)], GENERATIONS).coalesce(1)
     .write.mode("append").json(f"{root.rstrip('/')}/_generations"))
    for old in _made.pop(root, []):
        remove_folder(spark, old)
    _made[root] = [generation]
    return name


#: Generation folders that this process made, by root.
_made: dict[str, list[str]] = {}


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this process made, on whatever file system it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def retired_generations(spark: SparkSession, root: str) -> DataFrame:
    """(seq, generation) of all but the current generation, for the retention policy of the shared folder."""
    log = spark.read.schema(GENERATIONS).json(f"{root.rstrip('/')}/_generations")
    latest = log.agg(F.max("seq").alias("latest"))
    return log.join(latest, F.col("seq") < F.col("latest")).select("seq", "generation")


def current_generation(spark: SparkSession, root: str) -> TripIngest | None:
    """The trip ingest locations of the latest completed generation, if any."""
    try:
        log = spark.read.schema(GENERATIONS).json(f"{root.rstrip('/')}/_generations")
        latest = log.agg(F.max_by("generation", "seq")).first()[0]
    except AnalysisException:
        return None
    if latest is None:
        return None
    return TripIngest(landing="", target=f"{latest}/target",
                      checkpoint=f"{latest}/checkpoint", schema_dir=f"{latest}/schema")


# -- measured micro-batches ------------------------------------------------------------

def batch_observations(recorder: ProgressRecorder, files: dict[int, int] | None = None
                       ) -> list[tuple]:
    """(batch_id, files, cnt, avg_value) of each recorded batch that carried ``metric``."""
    out = []
    for m in sorted(observed_batches(recorder, METRIC), key=lambda m: m["batch_id"]):
        out.append((m["batch_id"], (files or {}).get(m["batch_id"]), m["cnt"], m["avg_value"]))
    return out


def observe_files(lines: DataFrame) -> DataFrame:
    """Count the distinct files of each micro-batch (at most its files per trigger)."""
    return lines.observe("files", F.size(F.collect_set("file_name")).cast("bigint")
                         .alias("cnt"))


# -- dedup and counts while streaming ---------------------------------------------------

@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for starting a stream that keeps state.

    Every micro-batch writes files for each partition of the state, however
    few rows it adds there, so the state gets two partitions for each core
    instead of as many as shuffles of batch jobs have.  RocksDB keeps it on
    disk, so it may outgrow memory, and writes only what a batch changed.  A
    stream copies the settings when it starts; one that has a checkpoint keeps
    the partitions and the kind of store that it began with.
    """
    with settings(spark, {"spark.sql.shuffle.partitions": str(2 * spark.sparkContext.defaultParallelism),
                          **STATE_STORE}):
        yield


def stamped(rows: DataFrame) -> DataFrame:
    """Rows with the time of their micro-batch, ``_batch``, under a watermark that passes it one batch later."""
    return rows.withColumn("_batch", F.current_timestamp()).withWatermark("_batch", "0 seconds")


def watch_stamped(query: StreamingQuery) -> None:
    """Wait for a stream of stamped rows to end; fail if it dropped any.

    Micro-batches are stamped with the clock: after a restart on a machine
    that is behind, rows count as late.
    """
    recorder = ProgressRecorder()
    recorder.watch(query)
    if recorder.late_rows():
        raise RuntimeError(f"{recorder.late_rows()} rows were dropped because the clock went back; load into a new "
                           "target and checkpoint")


def dedup_stream(rows: DataFrame) -> DataFrame:
    """Streaming trip_id dedup keeping, for each id, the first copy to arrive.

    Two stateful steps, both in the JVM:

    1. Rows are stamped with their micro-batch's time (``current_timestamp``
       is fixed per micro-batch and recorded in the offset log, so a rerun of
       a batch gets the same stamp) under a zero-delay watermark.  An
       append-mode aggregation per (trip_id, stamp) keeps the earliest copy
       by (file_modified, file_name, line_number); each batch's groups are
       emitted once the watermark passes them, one batch later, so a
       micro-batch never emits two candidates for one trip id.
    2. A global ``dropDuplicates`` on trip_id keeps the first candidate ever
       emitted and drops every later one, across micro-batches and restarts.

    The result equals the batch dedup however files fall into micro-batches.
    """
    others = [c for c in rows.columns if c not in ("trip_id", "file_modified")]
    candidates = stamped(rows.where(F.col("trip_id").isNotNull())).groupBy("trip_id", "_batch").agg(
        F.min_by(F.struct(*others), F.struct("file_modified", "file_name", "line_number"))
        .alias("_r"))
    firsts = candidates.dropDuplicates(["trip_id"])
    return firsts.select("trip_id", "_r.*").select(
        *[c for c in rows.columns if c != "file_modified"])


def dedup_stream_watermark(rows: DataFrame, delay: str = "2 days") -> DataFrame:
    """Dedup by trip_id within a bounded event-time delay (pickup time).

    Ids older than the watermark are forgotten, so state stays bounded; a
    copy arriving later than ``delay`` after the watermark passed its
    first copy's event time may be written again.  Rows without a pickup
    time use their file's arrival time.
    """
    event = F.coalesce(F.col(trips.PICKUP), F.col("file_modified"))
    with_time = rows.where(F.col("trip_id").isNotNull()).withColumn("event_time", event)
    return (with_time.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["trip_id"]).drop("event_time"))


def hourly_counts_stream(rows: DataFrame) -> DataFrame:
    """What each micro-batch adds to the trips and fare total of the UTC pickup hours it has rows of.

    Late files count in full, as a batch may add to any hour.  Only the hours
    of the latest batch are kept as state.
    """
    return trips.trip_hourly_counts(stamped(rows), "_batch")


def hourly_totals(added: DataFrame) -> DataFrame:
    """Trips and fare total per pickup hour from what the micro-batches so far have added."""
    return added.groupBy("window_start", "window_end").agg(
        F.sum("trips").alias("trips"), F.sum("fare_total").alias("fare_total"))


def observed_ingest(spark: SparkSession, ingest: TripIngest) -> DataFrame:
    """Run the ingest and return each micro-batch's files, row count and mean fare.

    The numbers are the observations the batches published while writing,
    read from the captured progress (one row per micro-batch).
    """
    result = ingest.run(spark)
    files = {m["batch_id"]: m["cnt"] for m in _named(result.recorder, "files")}
    rows = [(b, files.get(b), cnt, avg) for b, _, cnt, avg in batch_observations(result.recorder)]
    return spark.createDataFrame(rows, "batch_id bigint, files bigint, cnt bigint, avg_value double")


def _named(recorder: ProgressRecorder, name: str) -> list[dict]:
    out = []
    for row in recorder.progress:
        for metric in row[12]:
            if metric[0] == name:
                out.append({"batch_id": row[3], "cnt": metric[1]})
    return out


def run_dedup(spark: SparkSession, landing: str, target: str, checkpoint: str,
              files_per_batch: int | None = None, watermark: str | None = None,
              query_name: str | None = None) -> DataFrame:
    """Stream landed files into ``target`` keeping one row per trip id; read it back."""
    rows = parse_lines(landed_lines(spark, landing, files_per_batch), guard=False)
    deduped = (dedup_stream(rows) if watermark is None
               else dedup_stream_watermark(rows, watermark))
    writer = (deduped.select(*trips.TRIP_COLUMNS).writeStream.format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True).outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    with state_settings(spark):
        query = writer.start()
    if watermark is None:
        watch_stamped(query)
    else:
        ProgressRecorder().watch(query)
    return spark.read.parquet(target).select(*trips.TRIP_COLUMNS)


def run_hourly_counts(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      files_per_batch: int | None = None, query_name: str | None = None
                      ) -> DataFrame:
    """Keep hourly trip counts current while files stream in; return the final counts.

    Each micro-batch appends the hours it updates to ``target``, so neither
    the stream nor its driver holds the counts of all hours;
    ``hourly_totals`` of that table are the counts so far.
    """
    added = hourly_counts_stream(parse_lines(landed_lines(spark, landing, files_per_batch), guard=False))
    writer = (added.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    with state_settings(spark):
        query = writer.start()
    watch_stamped(query)
    return hourly_totals(spark.read.schema(added.schema).parquet(target))


def capture_live(spark: SparkSession, landing: str, run_dir: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Run a live trip ingest, capture its telemetry and land it as raw tables.

    Returns the captured progress reports as landed in ``query_progress``.
    """
    ingest = TripIngest(landing=landing, target=f"{run_dir}/target",
                        checkpoint=f"{run_dir}/checkpoint", schema_dir=f"{run_dir}/schema",
                        files_per_batch=files_per_batch)
    result = ingest.run(spark)
    telemetry = f"{run_dir}/telemetry"
    result.recorder.land(spark, telemetry)
    return spark.read.parquet(f"{telemetry}/query_progress")
