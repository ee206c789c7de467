"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ingestwatch.llm import neighbours


def brute_force(rows, k):
    found = {}
    for query, vector in rows:
        if query % 10 == 0:
            scores = sorted((float(np.sqrt(((np.array(v) - vector) ** 2).sum())), i) for i, v in rows if i != query)
            found[query] = [i for _, i in scores[:k]]
    return found


def test_recall_and_order(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.3 * draw.standard_normal(16)).tolist()) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    result = neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect()
    wanted, hits = brute_force([(i, np.array(v)) for i, v in rows], 10), 0
    for query, best in wanted.items():
        own = sorted((r.rank, r.vec_id, r.score) for r in result if r.query_id == query)
        assert [r for r, *_ in own] == list(range(1, 11))
        assert [(s, i) for _, i, s in own] == sorted((s, i) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 9 * len(wanted)


def test_odd_vectors(spark):
    good = [(i, [float(i % 3), 1.0]) for i in range(30)]
    odd = [(100, None), (110, [0.0, 0.0]), (120, [None, 1.0]), (130, [float("nan"), 1.0]), (140, [float("inf"), 1.0]),
           (150, [1.0]), (None, [1.0, 1.0]), (160, [])]
    table = spark.createDataFrame([*good, *odd, good[4]], "vec_id long, embedding array<double>")
    result = neighbours.nearest(table, F.col("vec_id") % 10 == 0, neighbours=5).orderBy("query_id", "rank").collect()
    found = {q: [r.vec_id for r in result if r.query_id == q] for q in {r.query_id for r in result}}
    assert found == {0: [3, 6, 9, 12, 15], 10: [1, 4, 7, 13, 16], 20: [2, 5, 8, 11, 14]}
    few = neighbours.nearest(table.where("vec_id IN (0, 1, 2)"), F.col("vec_id") == 0)
    assert [r.vec_id for r in few.orderBy("rank").collect()] == [1, 2]
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0


def test_parts_of_queries_and_candidates_all_meet(spark, monkeypatch):
    draw = np.random.default_rng(5)
    rows = [(i, draw.standard_normal(4).tolist() if i % 10 else [1.0, 2.0, 3.0, 4.0]) for i in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect()
    asked, deal = [], neighbours.dealt

    def watched(vectors, leaves, own, other):
        found = deal(vectors, leaves, own, other)
        if own == "query_part":
            asked.append(found)
        return found

    monkeypatch.setattr(neighbours, "dealt", watched)
    monkeypatch.setattr(neighbours, "PART", 20)
    monkeypatch.setattr(neighbours, "QUERY_PART", 20)
    assert sorted(neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect()) == sorted(whole)
    together = asked[0].groupBy("tree", "leaf", "part", "query_part").count().agg(F.max("count")).first()[0]
    assert together < 40  # of 60 equal queries


def test_distances_beyond_the_squares_of_doubles(spark):
    rows = [(0, [1e200, 1.0], 5, "x"), (1, [-1e200, 1.0], 5, "x"), (2, [3e200, 1.0], 5, "x"), (3, [1e200, 2.0], 5, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int, tree string")
    found = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 1.0), (1, 2e200), (2, 2e200)]


def test_moved_rows_grow_with_the_table(spark, monkeypatch):
    draw, moved, deal = np.random.default_rng(7), [], neighbours.dealt

    def watched(rows, leaves, own, other):
        moved.append(deal(rows, leaves, own, other))
        return moved[-1]

    monkeypatch.setattr(neighbours, "dealt", watched)
    monkeypatch.setattr(neighbours, "PART", 500)
    monkeypatch.setattr(neighbours, "SAMPLE", 2000)
    shares = []
    for n in (2000, 8000):
        table = spark.createDataFrame([(i, draw.standard_normal(4).tolist()) for i in range(n)],
                                      "vec_id long, embedding array<double>")
        moved.clear()
        neighbours.nearest(table, F.col("vec_id") % 100 == 0).count()
        shares.append(moved[0].count() / n)
    assert shares[1] <= shares[0] <= neighbours.TREES
