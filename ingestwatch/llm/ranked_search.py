"""Rank all documents for each query text, grouped by the terms that they hold.

One pass over the texts notes which query terms each document holds and how
often.  A second pass takes the documents in blocks and keeps a bitmap of them
for each term.  For a query, the bitmaps give every document's mask of matched
terms; all documents with one mask share an upper bound of their score.  The
masks are scored in order of that bound until no further one can reach the
best documents found so far, ties included, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ingestwatch.llm.common import documents, map_texts, stored
from ingestwatch.sources.tables import read_table

BEST = 50
#: Query texts searched for in one pass, at most; more take further passes.
QUERIES = 2_000

#: Terms are runs of ASCII letters and digits and all other characters beyond ASCII; A-Z count as a-z.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(FOLD).split()


class Queries:
    """The distinct terms of some queries, numbered, and the terms of each query."""

    def __init__(self, rows):
        self.numbers: dict[bytes, int] = {}
        held: dict[int, set[int]] = {}
        for row in rows:
            held.setdefault(row.item_id, set()).update(
                self.numbers.setdefault(term, len(self.numbers)) for term in terms_of(row.text))
        self.terms = {item: sorted(terms) for item, terms in sorted(held.items()) if terms}


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of terms, and the query terms it holds."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)  # the terms of QUERIES texts at most

    def make():
        import pandas as pd

        number = shared.value.get

        def note(batch):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = terms_of(text)
                held = Counter(map(number, words))
                held.pop(None, None)
                rows.append((doc_id, len(words), list(held.keys()), list(held.values())))
            return pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"]).astype({"doc_id": "Int64"})

        return note

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_texts(texts, make, "doc_id long, n long, terms array<int>, counts array<long>")


def mask_groups(masks):
    """A number for each row of ``masks`` (rows of 64-bit words), equal for equal rows only."""
    import pandas as pd

    groups = pd.factorize(masks[:, 0])[0]
    for word in masks.T[1:]:
        groups = pd.factorize(groups * len(masks) + pd.factorize(word)[0])[0]
    return groups


class Block:
    """Some documents with a bitmap for each term and what each occurrence adds to a score."""

    def __init__(self, doc_ids, n, sizes, terms, counts, n_terms: int, n_docs: int, n_words: int):
        import numpy as np

        self.doc_ids, self.terms, self.sizes = doc_ids, terms, sizes
        self.starts = np.cumsum(sizes) - sizes
        length = 50 + 50 * n * n_docs // n_words
        owner = np.repeat(np.arange(len(n)), sizes)
        self.part = 1_000_000_000 * counts // (1_000 * counts + 20 * length[owner])
        self.most = np.zeros(n_terms, "int64")
        np.maximum.at(self.most, terms, self.part)
        by_term = np.argsort(terms, kind="stable")
        edges = np.searchsorted(terms[by_term], np.arange(n_terms + 1))
        self.planes = np.zeros((n_terms, -(-len(n) // 8)), "uint8")
        for term in np.flatnonzero(np.diff(edges)):
            held = np.zeros(len(n), bool)
            held[owner[by_term[edges[term]:edges[term + 1]]]] = True
            self.planes[term] = np.packbits(held)

    def scores(self, docs, weights):
        """Exact scores of some documents; ``weights`` is zero for terms that the query lacks."""
        import numpy as np

        sizes = self.sizes[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.terms[at]] * self.part[at], ends - sizes)

    def search(self, terms, weights, best, keep: int):
        """The ``keep`` best (scores, doc_ids) of ``best`` and this block."""
        import numpy as np

        def least():
            return int(best[0][-1]) if len(best[0]) == keep else 1

        most = weights[terms] * self.most[terms]
        order = np.argsort(-most, kind="stable")
        terms, most = terms[order], most[order]
        # Documents that hold only the last terms can't reach the best ones.
        needed = int((np.cumsum(most[::-1])[::-1] >= least()).sum())
        if not needed:
            return best
        planes = self.planes[terms]
        docs = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(planes[:needed]), count=len(self.sizes)))
        if not len(docs):
            return best
        held = np.unpackbits(planes, axis=1, count=len(self.sizes))[:, docs]
        masks = np.zeros((len(docs), -(-len(terms) // 64) * 8), "uint8")
        masks[:, :-(-len(terms) // 8)] = np.packbits(held, axis=0).T
        groups = mask_groups(masks.view("uint64"))
        first = np.unique(groups, return_index=True)[1]
        bounds = (most @ held[:, first])[groups]
        order = np.argsort(-bounds, kind="stable")
        docs, bounds = docs[order], bounds[order]
        at, size = 0, 2 * keep
        while at < len(docs) and bounds[at] >= least():
            some = docs[at:at + size]
            scores = np.concatenate([best[0], self.scores(some, weights)])
            ids = np.concatenate([best[1], self.doc_ids[some]])
            first = np.lexsort((ids, -scores))[:keep]
            first = first[scores[first] > 0]
            best = scores[first], ids[first]
            at, size = at + size, 2 * size
        return best


def search(docs: DataFrame, items: DataFrame, keep: int = BEST) -> DataFrame:
    """The ``keep`` best documents of each item: (item_id, rank, doc_id, score).

    Rows with one item_id form one item.  Items without an id or without terms
    find nothing.  Documents without an id count in the statistics but are not
    listed; repeated rows count, and are listed, as documents of their own.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    passes = max(1, -(-items.select("item_id").distinct().count() // QUERIES))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        some = best_of_tasks(docs, Queries(part.toLocalIterator()), keep)
        found = some if found is None else found.union(some)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
            .select("item_id", "rank", "doc_id", "score"))


def best_of_tasks(docs: DataFrame, queries: Queries, keep: int) -> DataFrame:
    """(item_id, doc_id, score) of the ``keep`` best documents of each item in every task."""
    import numpy as np

    held = stored(postings(docs, queries.numbers), "postings")
    n_docs, n_words = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(queries.numbers), "int64")
    for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((queries.terms, weights))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        items, weights = shared.value
        items = {item: np.array(terms) for item, terms in items.items()}
        best = {item: (np.zeros(0, "int64"), np.zeros(0, "int64")) for item in items}
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy()
            block = Block(batch["doc_id"].to_numpy(), batch["n"].to_numpy(), sizes.astype("int64"),
                          batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy(),
                          len(weights), n_docs, n_words)
            own = np.zeros(len(weights), "int64")  # the weights of one item's terms, zero elsewhere
            for item, terms in items.items():
                own[terms] = weights[terms]
                best[item] = block.search(terms, own, best[item], keep)
                own[terms] = 0
        for item, (scores, ids) in best.items():
            yield pa.RecordBatch.from_pydict({"item_id": np.full(len(ids), item), "doc_id": ids, "score": scores})

    listed = held.where("doc_id IS NOT NULL AND size(terms) > 0")
    return listed.mapInArrow(run, "item_id long, doc_id long, score long")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(documents(spark, folder), read_table(spark, folder, "benchmark"))
