"""Keep or drop documents by rules on their statistics, learned as boosted trees.

Two fixed rules drop texts that are too short or repeat themselves.  The rest
is judged by gradient-boosted trees over shares such as signs per word or
repeated lines.  Where more of a statistic can only mean a worse text, the
trees are held to that: their score never rises with it.  All trees lie in
flat numpy arrays, so a batch of documents walks them together.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestwatch.llm.common import documents, labelled_texts
from ingestwatch.sources.tables import read_table

#: Labelled documents the trees are trained on, at most; those of one shard are held out.
TRAINING_ROWS, SHARDS, HELD_OUT = 8_000, 5, 0
THRESHOLD = 0.5
TREES, DEPTH, RATE, BINS, SMOOTHING, SMALLEST = 60, 3, 0.2, 48, 1.0, 5.0

MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5
BLANKS, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of the trees; -1 if the score may never rise with one, 0 if it may go either way.
FEATURES = {"words": 0, "chars_per_word": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
            "doubled_words": -1, "distinct_words": 0, "capitals": 0, "digits": 0, "marks": 0, "words_per_line": 0}


def repeated(codes, window: int = WINDOW) -> int:
    """Number of words that lie in a window of words found at least twice; ``codes`` numbers equal words alike."""
    import numpy as np

    if len(codes) <= window:
        return 0
    distinct = size = int(codes.max()) + 1
    key = codes
    for i in range(1, window):
        if size * distinct >= 1 << 63:
            key = pd.factorize(key)[0]
            size = int(key.max()) + 1
        key, size = key[:-1] * distinct + codes[i:], size * distinct
    key = pd.factorize(key)[0]
    again = (np.bincount(key)[key] > 1).astype("int64")
    edges = np.zeros(len(codes) + 1, "int64")
    edges[:len(again)] += again
    edges[window:] -= again
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts and features of a text, in the order of ``COUNTS`` and ``FEATURES``."""
    import numpy as np

    data = text.encode("utf-8", "replace")
    words = data.split()  # bytes part at ASCII blanks only
    codes = pd.factorize(np.array(words, dtype=object))[0] if words else np.zeros(0, "int64")
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    dup_lines, repeat_words = len(lines) - len(set(lines)), repeated(codes)

    def share(signs: str) -> float:
        return (len(data) - len(data.translate(None, signs.encode()))) / max(chars, 1)

    n = max(len(words), 1)
    doubled = int((codes[1:] == codes[:-1]).sum())
    distinct = int(codes.max()) + 1 if words else 0
    return ([len(words), chars, symbols, dup_lines, repeat_words],
            [len(words), chars / n, symbols / n, dup_lines / max(len(lines), 1), repeat_words / n, doubled / n,
             distinct / n, share(string.ascii_uppercase), share(string.digits), share(string.punctuation),
             len(words) / max(len(lines), 1)])


class Trees:
    """Boosted trees of equal depth; the children of node i are 2i + 1 and 2i + 2."""

    def __init__(self, rows, labels, signs: list[int], trees: int = TREES, depth: int = DEPTH):
        import numpy as np

        self.depth, inner = depth, (1 << depth) - 1
        self.feature = np.zeros((trees, inner), "int64")
        self.split = np.full((trees, inner), np.inf)  # a node that isn't split sends all rows left
        self.value = np.zeros((trees, inner + 1))
        rate = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(rate / (1 - rate)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[:-1])) if len(rows) else np.zeros(0)
                 for column in rows.T]
        bins = [np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)]
        margin = np.full(len(rows), self.base)
        for tree in range(trees if len(rows) else 0):
            chance = 1 / (1 + np.exp(-margin))
            slope, bend = chance - labels, chance * (1 - chance)
            waiting = [(0, np.arange(len(rows)), -np.inf, np.inf)]
            while waiting:
                node, at, low, high = waiting.pop()
                if node >= inner:
                    self.value[tree, node - inner] = RATE * step(slope[at].sum(), bend[at].sum(), low, high)
                    margin[at] += self.value[tree, node - inner]
                    continue
                best = best_split([b[at] for b in bins], edges, slope[at], bend[at], signs, low, high)
                left, right = (low, high), (low, high)
                goes_left = np.ones(len(at), bool)
                if best:
                    f, place, middle = best
                    self.feature[tree, node], self.split[tree, node] = f, edges[f][place]
                    goes_left = bins[f][at] <= place
                    if signs[f] < 0:  # every value on the right stays below every one on the left
                        left, right = (middle, high), (low, middle)
                waiting += [(2 * node + 1, at[goes_left], *left), (2 * node + 2, at[~goes_left], *right)]

    def score(self, rows):
        """Chance that a row of features belongs to a good text."""
        import numpy as np

        tree, row = np.arange(len(self.value)), np.arange(len(rows))[:, None]
        at = np.zeros((len(rows), len(tree)), "int64")
        for _ in range(self.depth):
            at = 2 * at + 1 + (rows[row, self.feature[tree, at]] > self.split[tree, at])
        return 1 / (1 + np.exp(-self.base - self.value[tree, at - self.split.shape[1]].sum(axis=1)))


def step(slope, bend, low, high):
    """Newton step of a leaf, kept within the bounds that the splits above it set."""
    import numpy as np

    return np.clip(-slope / (bend + SMOOTHING), low, high)


def best_split(bins, edges, slope, bend, signs, low, high):
    """(feature, edge, middle of both values) of the split that helps most, or None if none helps."""
    import numpy as np

    def gain(slopes, bends, values):
        return -(slopes * values + (bends + SMOOTHING) * values ** 2 / 2)

    best, found = 1e-6 + gain(slope.sum(), bend.sum(), step(slope.sum(), bend.sum(), low, high)), None
    for f, (column, cuts) in enumerate(zip(bins, edges, strict=True)):
        if not len(cuts):
            continue
        slopes, bends, count = (np.bincount(column, w, len(cuts) + 1).cumsum() for w in (slope, bend, None))
        left, right = (step(s, b, low, high) for s, b in (
            (slopes[:-1], bends[:-1]), (slopes[-1] - slopes[:-1], bends[-1] - bends[:-1])))
        gains = gain(slopes[:-1], bends[:-1], left) + gain(slopes[-1] - slopes[:-1], bends[-1] - bends[:-1], right)
        allowed = (count[:-1] >= SMALLEST) & (count[-1] - count[:-1] >= SMALLEST)
        if signs[f] < 0:
            allowed &= left >= right
        gains = np.where(allowed, gains, -np.inf)
        place = int(gains.argmax())
        if gains[place] > best:
            best, found = gains[place], (f, place, (left[place] + right[place]) / 2)
    return found


def train_rules(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Trees:
    """Trees from at most ``limit`` labelled documents; without any, every score is one half."""
    import numpy as np

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text)[1] for text in texts], dtype=object)

    # Only the features reach the driver: under 1 MB for the default limit.
    rows = (labelled_texts(docs, labels, "quality", HELD_OUT, SHARDS, limit)
            .select("doc_id", "label", features("text").alias("features")).toPandas().sort_values("doc_id"))
    table = np.array(rows["features"].tolist(), "float64").reshape(len(rows), len(FEATURES))
    return Trees(table, rows["label"].to_numpy("float64"), list(FEATURES.values()))


def with_rules(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with a struct ``rules``: the counts of each text, its score and the verdicts.

    A null text counts as empty, which the fixed rules drop.  A column named
    ``rules`` is replaced; all others stay as they are.
    """
    counts = ", ".join(f"{name} long" for name in COUNTS)

    @F.pandas_udf(f"{counts}, base_failed boolean, score double, kept boolean")
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import numpy as np

        for texts in parts:
            found = [statistics(text) for text in texts]
            rows = pd.DataFrame([counts for counts, _ in found], columns=COUNTS, dtype="int64")
            rows["base_failed"] = (rows["n_words"] < MIN_WORDS) | (
                100 * rows["n_repeat_words"] > MAX_REPEATED_PERCENT * rows["n_words"])
            rows["score"] = trees.score(np.array([f for _, f in found], "float64").reshape(-1, len(FEATURES)))
            rows["kept"] = ~rows["base_failed"] & (rows["score"] >= THRESHOLD)
            yield rows

    return docs.withColumn("rules", judge(F.coalesce("text", F.lit(""))))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of each document: (doc_id, counts, base_failed, score, kept).

    Repeated rows give repeated results; a row without an id is judged like any other.
    """
    docs = documents(spark, folder)
    trees = train_rules(docs, read_table(spark, folder, "labels"))
    return with_rules(docs.select("doc_id", "text"), trees).select("doc_id", "rules.*")
