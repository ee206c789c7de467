"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: beginnings of words that
occur in clearly more toxic documents than chance allows, each weighted by
its log odds.  Texts and lexicon are folded first, so that look-alike letters
of other alphabets and digits written for letters match.  One Aho-Corasick
pass finds all terms at word starts.  Hits inside an exception phrase don't
count.  The summed weights, alone and divided by the text's length, give the score
through a logistic curve fitted on the same labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestwatch.llm.common import documents, labelled_texts, shard, with_score
from ingestwatch.sources.tables import read_table

SHARDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
#: Labelled documents the lexicon is learned from, at most.
TRAINING_ROWS = 20_000
#: Lengths of word beginnings that may become terms; whole words may be longer.
SHORTEST, LONGEST = 4, 12
#: Log-likelihood ratio a term must reach, and the toxic documents that must hold it.
EVIDENCE, SUPPORT = 25.0, 4

#: Latin letters and the letters of other alphabets that look like them.
LOOK_ALIKES = {
    "a": "аαａ", "b": "вβｂ", "c": "сϲｃ", "d": "ԁｄ", "e": "еεｅ", "f": "ｆ", "g": "ɡｇ", "h": "һнｈ",
    "i": "іιｉlӏｌ", "j": "јｊ", "k": "кκｋ", "m": "мｍ", "n": "пｎ", "o": "оοσｏ", "p": "рρｐ", "q": "ԛｑ",
    "r": "гｒ", "s": "ѕｓ", "t": "тτｔ", "u": "υｕ", "v": "νѵｖ", "w": "ԝωｗ", "x": "хχｘ", "y": "уγｙ",
    "z": "ｚ",
}
#: Digits and signs written for letters; i and l fold to one letter, as 1 stands for both.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
INVISIBLE = "­​‌‍⁠﻿"
FOLDED = str.maketrans({**SUBSTITUTES, **{x: a for a, others in LOOK_ALIKES.items() for x in others},
                        **dict.fromkeys(INVISIBLE)})

#: Phrases in which an abusive word isn't meant as abuse.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish", "circus clown",
              "idiot proof", "pathetic fallacy")

WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    return text.lower().translate(FOLDED)


@dataclass
class Lexicon:
    """Weighted terms, exception phrases, and the curve from hits to a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)
    automaton: object = field(default=None, repr=False)

    def compile(self) -> Lexicon:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self.automaton.add_word(fold(term), (len(fold(term)), weight))
        for phrase in self.exceptions:
            self.automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        if len(self.automaton):
            self.automaton.make_automaton()
        return self

    def features(self, text: str) -> tuple[float, float]:
        """Log of the summed weights, and of their share in 1000 characters."""
        text = fold(text)
        hits, exempt = [], []
        for end, (length, weight) in self.automaton.iter(text) if len(self.automaton) else ():
            start = end + 1 - length
            if start and text[start - 1].isalnum():
                continue
            if weight is None:
                exempt.append((start, end))
            else:
                hits.append((start, end, weight))
        total = sum(w for a, b, w in hits if not any(s <= a and b <= e for s, e in exempt))
        return math.log1p(total), math.log1p(1000 * total / (len(text) + 100))

    def score(self, features: tuple[float, float]) -> float:
        a, b, c = self.curve
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, a + b * features[0] + c * features[1]))))


def beginnings(text: str) -> set[str]:
    """The folded words of a text and their beginnings."""
    words = {w for w in WORD.findall(fold(text)) if len(w) >= SHORTEST}
    return words | {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST + 1))}


def term_counts(training: DataFrame) -> DataFrame:
    """(term, toxic, clean): labelled documents that hold each term, summed in each task first."""
    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        def table(counts):
            return pd.DataFrame([(t, a, b) for t, (a, b) in counts.items()], columns=["term", "toxic", "clean"])

        counts: dict[str, list[int]] = {}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                for term in beginnings(text):
                    counts.setdefault(term, [0, 0])[1 - label] += 1
                if len(counts) > 2_000_000:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return (training.mapInPandas(run, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def choose_terms(counts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Terms that mark toxic documents, each without those that a shorter kept term covers."""
    base = toxic / max(toxic + clean, 1)
    held = F.col("toxic") + F.col("clean")
    share = F.col("toxic") / held
    ratio = 2 * (F.col("toxic") * F.log(share / base)
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    rows = (counts.where((F.col("toxic") >= SUPPORT) & (share > 0.5))
            .select("term", "toxic", odds.alias("weight"), ratio.alias("evidence"))
            .where(F.col("evidence") >= EVIDENCE)
            .orderBy(F.length("term"), "term").toLocalIterator())
    # By the shortest beginning that marks toxic texts: the longest one that nearly all of them share.
    kept: dict[str, tuple[int, str, float]] = {}
    for row in rows:
        start = next((row.term[:n] for n in range(SHORTEST, len(row.term)) if row.term[:n] in kept), row.term)
        if start not in kept or row.toxic >= 0.9 * kept[start][0] and row.term.startswith(kept[start][1]):
            kept[start] = (max(row.toxic, kept.get(start, (0,))[0]), row.term, row.weight)
    return {term: weight for _, term, weight in kept.values()}


def fit_curve(features, labels) -> tuple[float, float, float]:
    """Logistic regression on two features by Newton steps, with a small penalty."""
    import numpy as np

    x = np.column_stack([np.ones(len(labels)), features])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-2, 1e-2])
        w += np.linalg.solve(curvature, x.T @ (labels - p) - [0.0, 1e-2 * w[1], 1e-2 * w[2]])
    return tuple(map(float, w))


def learn_lexicon(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Lexicon:
    """Learn terms, weights and curve from at most ``limit`` labelled documents.

    Without toxic training documents the lexicon is empty and every score is
    the share of toxic labels, smoothed.
    """
    training = labelled_texts(docs, labels, "toxic", HELD_OUT, SHARDS, limit)
    sizes = training.groupBy("label").count().collect()
    toxic, clean = (sum(r["count"] for r in sizes if r["label"] == x) for x in (1, 0))
    terms = choose_terms(term_counts(training), toxic, clean) if toxic and clean else {}
    lexicon = Lexicon(terms)

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        own = Lexicon(terms).compile()
        for batch in batches:
            found = [own.features(text) for text in batch["text"]]
            yield pd.DataFrame(found, columns=["total", "dense"]).assign(label=batch["label"].to_numpy())

    # At most ``limit`` rows of three numbers.
    rows = training.mapInPandas(run, "total double, dense double, label int").toPandas()
    if terms:
        lexicon.curve = fit_curve(rows[["total", "dense"]].to_numpy(), rows["label"].to_numpy())
    else:
        lexicon.curve = (math.log((toxic + 0.5) / (clean + 1.5)), 0.0, 0.0)
    return lexicon


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with the toxicity ``score`` of each text; it replaces a column of that name."""
    def make():
        own = Lexicon(lexicon.weights, lexicon.exceptions, lexicon.curve).compile()
        return lambda text: own.score(own.features(text))

    return with_score(docs, make)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document: (doc_id, held_out, score, predicted).

    Labels of held-out documents are never used.  Empty texts get the score
    of a text without hits; repeated rows give repeated results; ``held_out``
    is null for a null doc_id.
    """
    docs = documents(spark, folder)
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), lexicon).select(
        "doc_id", (shard("doc_id", SHARDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
