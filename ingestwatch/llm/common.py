"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ingestwatch.session import checkpoint_root
from ingestwatch.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Later steps then start from files that any executor can read, so a lost
    executor costs no recomputation of the steps before.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shard(key: str, of: int) -> Column:
    """crc32 of the key's text modulo ``of``: a fixed split of rows (null for a null key)."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % of


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out_shard: int,
                   shards: int, limit: int) -> DataFrame:
    """At most ``limit`` labelled training texts: (doc_id, text, label), in a fixed pseudo-random order.

    Rows of the held-out shard, null labels and null ids are left out; a doc_id
    labelled twice counts once, with the larger label, and of several texts with
    one doc_id the one with the smallest hash is taken.
    """
    chosen = (labels.where(F.col(label).isNotNull() & (shard("doc_id", shards) != held_out_shard))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Each task reduces its texts first, so an id on very many rows moves one text a task.
    one = F.min(F.struct(F.xxhash64("text"), "text"))["text"]
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(one.alias("text")).select(
        "doc_id", "text", "label")


def map_texts(df: DataFrame, make: Callable[[], Callable], schema: str | StructType) -> DataFrame:
    """Apply a per-batch function to ``df``; ``make()`` runs once a task and returns the function.

    The function takes a pandas frame of at most a few hundred rows and
    returns a frame with the columns of ``schema``.
    """
    def run(batches: Iterator) -> Iterator:
        work = make()
        for batch in batches:
            for at in range(0, len(batch), 512):
                yield work(batch.iloc[at:at + 512])

    return df.mapInPandas(run, schema)


def boxed(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text): all columns in ``row``, so that names added later can't clash with them."""
    return docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))


def only_rows(rows: DataFrame, chosen: DataFrame, on: list[str]) -> DataFrame:
    """The unboxed row of ``rows`` for each row of ``chosen`` with the same doc_id and ``on`` columns.

    A null doc_id matches a null one; repeated rows count once.
    """
    # The id is part of the key, so copies of one text are dealt to many tasks.
    same_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("same_id")
    keys = ["same_id", *on]
    return (rows.select("row", same_id, *on).join(chosen.select(same_id, *on), keys, "left_semi")
            .dropDuplicates(keys).select("row.*"))


def with_score(docs: DataFrame, make: Callable[[], Callable[[str], float]]) -> DataFrame:
    """``docs`` with a column ``score`` of each text; a null text counts as empty.

    ``make()`` runs once a task and returns the function from text to score.
    """
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        work = make()
        for texts in parts:
            yield pd.Series([work(text) for text in texts], dtype="float64")

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))
