"""Sinks for routed records: partitioned tables and batched remote delivery.

Remote delivery runs on the executors: ``mapInPandas`` hands each task's
rows to a sender in batches and yields one status row per batch.  A
sender that raises marks its batch failed, with the error text and the ids
of its records, and the other batches still go.  Tasks can be retried, so
delivery is at least once; every record carries a stable id the receiving
store can use to collapse repeats.

An audit table append is idempotent: records get a stable id from their
query id and time, and ids already in the table are not appended again.
"""

from __future__ import annotations

import json
import re
import traceback
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ingestwatch.functions.shipping import ship_by_value

ship_by_value(__name__)

STATUS_SCHEMA = ("batch_key string, destination string, records bigint, first_id string, "
                 "last_id string, record_ids array<string>, status string, error string")

DEFAULT_BATCH_ROWS = 500


def stable_id(*cols: Column | str) -> Column:
    """A stable record id: SHA-256 of the given columns' text, null-safe."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("\u0000")).cast("string")
             for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def _chunks(frame: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    for start in range(0, len(frame), size):
        yield frame.iloc[start:start + size]


def _sender_task(send: Callable[[str, pd.DataFrame], None], id_col: str, dest_col: str | None,
                 batch_rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            groups = ([(d, g) for d, g in frame.groupby(dest_col, dropna=False, sort=True)]
                      if dest_col else [(None, frame)])
            for destination, group in groups:
                for chunk in _chunks(group, batch_rows):
                    ids = chunk[id_col].astype(str).tolist()
                    status, error = "sent", None
                    try:
                        send(destination, chunk)
                    except Exception as exc:
                        status = "failed"
                        error = "".join(traceback.format_exception_only(type(exc), exc)).strip()
                    yield pd.DataFrame({
                        "batch_key": [str(uuid.uuid4())],
                        "destination": [None if destination is None else str(destination)],
                        "records": [len(chunk)], "first_id": [ids[0]], "last_id": [ids[-1]],
                        "record_ids": [ids], "status": [status], "error": [error]})
    return run


def deliver(records: DataFrame, send: Callable[[str, pd.DataFrame], None], id_col: str,
            destination_col: str | None = None, batch_rows: int = DEFAULT_BATCH_ROWS
            ) -> DataFrame:
    """Send records in batches from the executors; one status row per batch.

    ``send(destination, batch)`` receives a pandas DataFrame of at most
    ``batch_rows`` records of one destination.  The returned DataFrame is
    lazy: write or cache it once, since evaluating it again sends again.
    """
    return records.mapInPandas(_sender_task(send, id_col, destination_col, batch_rows),
                               STATUS_SCHEMA)


def failed_records(records: DataFrame, statuses: DataFrame, id_col: str) -> DataFrame:
    """The records of failed batches, kept for a later retry."""
    failed = (statuses.where(F.col("status") == "failed")
              .select(F.explode("record_ids").alias("_id")).distinct())
    return records.join(failed, records[id_col].cast("string") == failed["_id"], "left_semi")


class FolderDrop:
    """A sender that drops each batch as a JSON-lines file into a folder.

    It stands in for a log store's ingestion endpoint where a folder shared
    by the cluster is the store; the file name is unique per batch.  The
    folder may be a path or the URI of any file system Arrow can open; with
    another one the batch fails and nothing lands on a worker's own disk.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, destination, batch: pd.DataFrame) -> None:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", self.folder))
        target = f"{root}/{'default' if destination is None else destination}"
        store.create_dir(target, recursive=True)
        lines = [json.dumps(record, default=str, ensure_ascii=False) + "\n"
                 for record in batch.to_dict(orient="records")]
        with store.open_output_stream(f"{target}/batch-{uuid.uuid4().hex}.json") as file:
            file.write("".join(lines).encode())


def append_new(records: DataFrame, path: str, id_col: str, partition_by: list[str]) -> None:
    """Append records whose id is not yet in the table at ``path``.

    The existing ids are read with partition pruning on the partitions the
    new records touch, and anti-joined; a retried append adds nothing.
    """
    spark = records.sparkSession
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    fresh = records
    if existing is not None and id_col in existing.columns:
        touched = records.select(*partition_by).distinct()
        known = existing.join(touched, partition_by, "left_semi").select(id_col)
        fresh = records.join(known, id_col, "left_anti")
    (fresh.hint("rebalance", *partition_by)
     .write.mode("append").partitionBy(*partition_by).parquet(path))
