"""Quality scores from a logistic regression on hashed word n-grams.

Words and runs of signs are hashed, alone and in pairs, into a fixed number
of buckets.  A pair of equal words goes to one bucket whatever the word, so
repetition is learned as such.  The weights are trained with
follow-the-regularised-leader updates, which keep most of them at zero, and a
text's score is the sparse dot product of its bucket counts with them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestwatch.llm.common import documents, labelled_texts, shard, with_score
from ingestwatch.sources.tables import read_table

SHARDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
#: Labelled documents the classifier is trained on, at most.
TRAINING_ROWS = 8_000
BUCKETS = 1 << 18
PASSES = 3
#: Learning rate and the penalties on a weight's size.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1

WORD = re.compile(r"\w+|[^\w\s]+")
#: Distinct words a task remembers the hash of.
REMEMBERED = 500_000


class Hashes(dict):
    """Word to 32-bit hash, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = zlib.crc32(word.encode("utf-8", "replace"))
        return value


def buckets(text: str, hashes: Hashes):
    """The bucket of each word and pair of words of a text."""
    import numpy as np

    words = WORD.findall(text)
    one = np.fromiter(map(hashes.__getitem__, words), "uint64", len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    two[one[:-1] == one[1:]] = 0
    return np.concatenate([one % np.uint64(BUCKETS),
                           (two * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)]).astype("int64")


def train_ftrl(texts: list[str], labels: list[int], passes: int = PASSES):
    """Weights by follow-the-regularised-leader updates, one text at a time; the last is the bias."""
    import numpy as np

    hashes, z, n = Hashes(), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        sums = z[at]
        return np.where(np.abs(sums) <= L1, 0.0,
                        (np.sign(sums) * L1 - sums) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    rows = []
    for text in texts:
        at, counts = np.unique(buckets(text, hashes), return_counts=True)
        rows.append((np.append(at, BUCKETS), np.append(counts / max(counts.sum(), 1) ** 0.5, 1.0)))
    for _ in range(passes):
        for (at, values), label in zip(rows, labels, strict=True):
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(values @ w, -50, 50))) - label) * values
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope ** 2
    return weights(slice(None))


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS):
    """Train on at most ``limit`` labelled documents; without any, every score is one half."""
    import numpy as np

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        rows = pd.concat([batch for batch in batches] or [pd.DataFrame({"text": [], "label": []})])
        weights = train_ftrl(rows["text"].tolist(), rows["label"].tolist())
        at = np.flatnonzero(weights)
        yield pd.DataFrame({"bucket": at, "weight": weights[at]})

    # The sample is bounded, so one task can hold it; its order is fixed by a hash of the id.
    training = (labelled_texts(docs, labels, "quality", HELD_OUT, SHARDS, limit)
                .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text"))
    found = training.select("text", "label").mapInPandas(run, "bucket long, weight double").toPandas()
    weights = np.zeros(BUCKETS + 1)
    weights[found["bucket"].to_numpy("int64")] = found["weight"]
    return weights


def with_quality(docs: DataFrame, weights) -> DataFrame:
    """``docs`` with the quality ``score`` of each text; it replaces a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 2 MB whatever the input

    def make():
        import numpy as np

        hashes, weights = Hashes(), shared.value

        def score(text):
            at = buckets(text, hashes)
            margin = weights[at].sum() / max(len(at), 1) ** 0.5 + weights[-1]
            return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))

        return score

    return with_score(docs, make)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document: (doc_id, held_out, score, predicted).

    Labels of held-out documents are never used.  An empty text gets the
    score of the bias alone; repeated rows give repeated results;
    ``held_out`` is null for a null doc_id.
    """
    docs = documents(spark, folder)
    weights = train_quality(docs, read_table(spark, folder, "labels"))
    return with_quality(docs.select("doc_id", "text"), weights).select(
        "doc_id", (shard("doc_id", SHARDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
