"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample: each node splits its vectors at the
median of their projections on the line through two random ones.  Every vector is then
filed under one leaf of each tree.  A query walks all trees through one
priority queue, nearest split planes first, until the leaves it has reached
hold enough vectors.  The vectors of those leaves are compared exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ingestwatch.llm.common import stored
from ingestwatch.sources.tables import read_table

TREES, LEAF = 12, 512
#: Vectors the trees are grown on, at most.
SAMPLE = 32_768
#: Rows in the leaves a query reaches, over all trees, as a share of the sample.  Vectors that
#: lie in clusters need far less; those spread evenly in many dimensions need this much.
REACH = 1.0
#: Vectors of one leaf, and queries that reach it, compared at once; more are dealt out in parts.
#: A leaf's vectors are copied once for each part of its queries, so those parts are large.
PART, QUERY_PART = 8_192, 65_536


class Tree:
    """Random directions with the median projection of the sample on each."""

    def __init__(self, vectors, seed: int, leaf: int = LEAF):
        import numpy as np

        random = np.random.default_rng(seed)
        #: direction, split and children of each node; a leaf has its size in the sample.
        self.directions, self.splits, self.children, self.sizes = [], [], [], []

        def grow(rows) -> int:
            at = len(self.splits)
            for column in (self.directions, self.splits, self.children, self.sizes):
                column.append(None)
            direction = np.zeros(vectors.shape[1])
            if len(rows) > 1:
                direction = np.subtract(*vectors[random.choice(rows, 2, replace=False)])
                direction /= max(np.linalg.norm(direction), 1e-300)
            heights = vectors[rows] @ direction
            split = float(np.median(heights)) if len(rows) else 0.0
            low = heights <= split
            self.directions[at], self.splits[at], self.sizes[at] = direction, split, len(rows)
            if len(rows) > leaf and 0 < low.sum() < len(rows):
                self.children[at] = (grow(rows[low]), grow(rows[~low]))
            return at

        grow(np.arange(len(vectors)))
        self.directions = np.array(self.directions)

    def leaves(self, vectors):
        """The leaf of each vector."""
        import numpy as np

        found = np.zeros(len(vectors), "int64")
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if self.children[node] is None:
                found[rows] = node
            elif len(rows):
                low = vectors[rows] @ self.directions[node] <= self.splits[node]
                waiting += [(self.children[node][0], rows[low]), (self.children[node][1], rows[~low])]
        return found


def probes(forest: list[Tree], vector, reach: float = REACH) -> list[tuple[int, int]]:
    """(tree, leaf) pairs to look at for a query, by one priority queue over all trees."""
    heights = [tree.directions @ vector for tree in forest]
    queue, found, held = [(0.0, t, 0) for t in range(len(forest))], [], 0
    while queue and held < reach * forest[0].sizes[0]:
        far, t, node = heapq.heappop(queue)
        tree = forest[t]
        while tree.children[node] is not None:
            height = heights[t][node] - tree.splits[node]
            near, other = tree.children[node] if height <= 0 else tree.children[node][::-1]
            heapq.heappush(queue, (max(far, abs(height)), t, other))
            node = near
        found.append((t, node))
        held += tree.sizes[node]
    return found


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows that take part.

    Null and zero vectors and those with null or non-finite parts don't, nor
    do rows without an id or whose length isn't the most common one.
    """
    rows = table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
                      & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths["n"] if lengths else 0))


def dealt(rows: DataFrame, leaves: DataFrame, own: str, other: str) -> DataFrame:
    """``rows`` of each leaf dealt into its parts of the side ``own``, each once for every part of the side ``other``."""
    return (rows.join(F.broadcast(leaves), ["tree", "leaf"])
            .withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.col(f"{own}s")))
            .withColumn(other, F.explode(F.expr(f"sequence(0L, {other}s - 1)"))).drop(f"{own}s", f"{other}s"))


def distances(vectors, vector):
    """Euclidean distance of each row to ``vector``, also where its square is beyond all doubles."""
    import numpy as np

    with np.errstate(over="ignore", invalid="ignore"):
        gaps = vectors - vector
        found = np.sqrt((gaps ** 2).sum(axis=1))
        far = np.flatnonzero(~np.isfinite(found))
        if len(far):
            size = np.abs(gaps[far]).max(axis=1, keepdims=True)
            found[far] = np.nan_to_num(size[:, 0] * np.sqrt(((gaps[far] / size) ** 2).sum(axis=1)), nan=np.inf, posinf=np.inf)
    return found


def nearest(table: DataFrame, queries, neighbours: int = 10, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The nearest vectors found for each row that the condition ``queries`` (on vec_id) picks.

    (query_id, rank, vec_id, score): score is the Euclidean distance in double
    precision, ties go to the smaller vec_id, and a query's own row is no
    candidate.  An id given twice counts once, with its nearer vector.
    """
    import numpy as np

    rows = stored(usable_vectors(table, key, vector), "vectors")
    # Only the smallest ids of equal vectors can be among the nearest.
    same = Window.partitionBy("vector").orderBy("vec_id")
    index = stored(rows.distinct().withColumn("copy", F.row_number().over(same))
                   .where(F.col("copy") <= neighbours + 1).drop("copy"), "distinct-vectors")
    sample = index.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE).toPandas()
    result = "query_id long, vec_id long, score double"
    if sample.empty:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = np.stack(sample["vector"])
    # Bounded by the sample: under 2 * SAMPLE / LEAF directions a tree.
    forest = [Tree(known, seed) for seed in range(TREES)]

    def file(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            vectors = np.stack(batch["vector"]) if len(batch) else np.zeros((0, known_width))
            for t, tree in enumerate(forest):
                yield pd.DataFrame({"tree": t, "leaf": tree.leaves(vectors), "vec_id": batch["vec_id"].to_numpy(),
                                    "vector": batch["vector"].to_numpy()})

    def ask(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            found = [(t, leaf, query, vector) for query, vector in zip(batch["vec_id"], batch["vector"], strict=True)
                     for t, leaf in probes(forest, vector)]
            yield pd.DataFrame(found, columns=["tree", "leaf", "vec_id", "vector"])

    def compare(queries, candidates):
        import pandas as pd

        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids, vectors = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"])
        found = []
        for query, vector in zip(queries["vec_id"], queries["vector"], strict=True):
            scores, others = distances(vectors, vector), np.flatnonzero(ids != query)
            best = others[np.lexsort((ids[others], scores[others]))[:neighbours]]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(found)

    known_width = known.shape[1]
    schema = "tree int, leaf long, vec_id long, vector array<double>"
    asked = stored(rows.where(queries).mapInPandas(ask, schema), "probes")
    # One row for each leaf that a query reaches; vectors in other leaves stay where they are.
    growth = index.count() / len(sample)
    sizes = table.sparkSession.createDataFrame(
        [(t, leaf, max(1, math.ceil(size * growth / PART))) for t, tree in enumerate(forest)
         for leaf, size in enumerate(tree.sizes) if tree.children[leaf] is None], "tree int, leaf long, parts long")
    leaves = asked.groupBy("tree", "leaf").agg(
        F.ceil(F.count(F.lit(1)) / QUERY_PART).alias("query_parts")).join(F.broadcast(sizes), ["tree", "leaf"])
    filed = dealt(index.mapInPandas(file, schema), leaves, "part", "query_part")
    asked = dealt(asked, leaves, "query_part", "part")
    place = ["tree", "leaf", "part", "query_part"]
    found = asked.groupBy(place).cogroup(filed.groupBy(place)).applyInPandas(compare, result)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
