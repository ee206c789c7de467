"""Routing application log records while they stream in.

Records are deduplicated by id in the state store (so a record delivered
again in a later micro-batch or run is not written twice), filtered to
info and above and appended to one table partitioned by destination and
UTC day: each destination is its own set of partition folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestwatch.operators import logs
from ingestwatch.streaming.capture import ProgressRecorder


#: Bytes that a written file should hold, before compression.
FILE_BYTES = 128 << 20


def routed_stream(records: DataFrame, min_level: int = logs.INFO, batch_bytes: int = 1 << 30) -> DataFrame:
    """Deduplicated records in export layout, grouped by destination and day.

    The level filter runs before the dedup, so only ids of kept records
    enter the state store.  ``batch_bytes`` is what a micro-batch reads at
    most.  Should one busy day make up all of it, its rows still go to as many
    tasks, by a hash of the record id, as there are files to fill.
    """
    spread = max(1, -(-batch_bytes // FILE_BYTES))
    kept = records.where(F.col("level_no") >= F.lit(min_level))
    rows = logs.export_rows(kept.dropDuplicates(["record_id"]), min_level)
    salt = F.pmod(F.xxhash64("record_id"), F.lit(spread))
    return rows.repartition("destination", "date", salt)


def route_stream(records: DataFrame, target: str, checkpoint: str,
                 min_level: int = logs.INFO, query_name: str | None = None,
                 batch_bytes: int = 1 << 30) -> ProgressRecorder:
    """Process every available record into ``target`` and stop.

    ``batch_bytes`` should be the ``bytes_per_batch`` that the source was given.
    """
    writer = (routed_stream(records, min_level, batch_bytes).writeStream.format("parquet")
              .partitionBy("destination", "date")
              .option("path", target).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True).outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    recorder = ProgressRecorder()
    recorder.watch(writer.start())
    return recorder


def read_routed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*logs.EXPORT_COLUMNS)
