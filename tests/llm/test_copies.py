"""Exact and near deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ingestwatch.llm import exact_dedup, simhash
from ingestwatch.llm.components import components


def test_exact_groups_of_odd_rows(odd_docs, no_docs, odd_texts):
    groups = defaultdict(list)
    for doc_id, text in odd_texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    wanted = Counter()
    for doc_id, text in odd_texts:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        first = min(groups[bare], key=lambda x: (x[0], x[1], x[2] or 0))
        wanted[doc_id, first[2], len(groups[bare]), (-len(text or ""), doc_id) == (first[0], first[2]),
               hashlib.sha256(bare.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_groups(odd_docs, capacity=2).collect())) == wanted
    assert exact_dedup.exact_groups(no_docs).count() == 0


def test_one_row_of_each_group_stays_whole(odd_docs, no_docs, odd_texts):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    bare = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in rows]
    assert len(bare) == len(set(bare)) == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in odd_texts})
    assert {(r.fingerprint, r.score, r.n_chars, r.same_id) for r in rows} == {("x", 1.5, 7, "k")}
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_directory_splits_overfull_buckets(spark):
    entries = spark.range(5000).selectExpr("xxhash64(id) AS key").union(spark.sql("SELECT 7L AS key FROM range(900)"))
    directory = exact_dedup.bucket_directory(entries, capacity=300)
    sizes = (entries.withColumn("cell", exact_dedup._leading(exact_dedup.MOST_BITS)).join(directory, "cell")
             .groupBy("depth", "bucket").count().collect())
    assert sum(r["count"] for r in sizes) == 5900
    assert [r for r in sizes if r["count"] > 300] == [r for r in sizes if r.depth == exact_dedup.MOST_BITS]
    assert len(sizes) > 15


def plain_fingerprint(text: str) -> int:
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def test_fingerprints(odd_texts):
    for _, text in odd_texts:
        assert simhash.fingerprint(text or "") == plain_fingerprint(text or "")


def near_prints(n: int, seed: int) -> np.ndarray:
    """Distinct fingerprints, many of them a few bits from another."""
    draw = random.Random(seed)
    prints = {draw.getrandbits(64) for _ in range(n)}
    for x in list(prints):
        for _ in range(draw.choice([0, 0, 1, 3])):
            for bit in draw.sample(range(64), draw.randint(1, 6)):
                x ^= 1 << bit
            prints.add(x)
    return np.array(sorted(prints), "uint64")


@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_bit_planes_equal_pairwise_distances(distance):
    prints = near_prints(150, distance)
    near = simhash.within(prints, distance)
    wanted = np.bitwise_count(prints[:, None] ^ prints[None]) <= distance
    found = np.eye(len(prints), dtype=bool) if near is None else np.unpackbits(
        near.view("uint8"), axis=1, bitorder="little")[:, :len(prints)].astype(bool)
    assert (found == wanted).all()


@pytest.mark.parametrize("tile", [4096, 8])
def test_links_join_all_near_fingerprints(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)  # a small one deals large buckets out in parts
    prints = near_prints(300, 1)
    nodes = spark.createDataFrame([(i, int(x)) for i, x in enumerate(prints.view("int64"))], "node long, fingerprint long")
    roots = dict(map(tuple, components(simhash.near_links(nodes)).collect()))
    label = list(range(len(prints)))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    for _ in range(len(prints)):
        label = [min(label[j] for j in np.flatnonzero(row)) for row in near]
    assert [roots.get(i, i) for i in range(len(prints))] == label


def test_near_groups_of_odd_rows(odd_docs, no_docs, odd_texts):
    rows = simhash.near_groups(odd_docs).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in rows) == Counter(
        (i, f"{plain_fingerprint(t or ''):016x}") for i, t in odd_texts)
    assert {r.component_id for r in rows if r.doc_id in (0, 1, 2)} == {0}
    kept = simhash.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r.component_id for r in rows})
    assert simhash.near_groups(no_docs).count() == simhash.drop_near_copies(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    assert {r.root for r in components(links).collect()} == {0}


def test_copies_meet_whatever_their_share(spark):
    # Two texts with many copies, one of them with lengths that differ, among single ones.
    docs = spark.sql("SELECT id AS doc_id, CASE WHEN id % 3 = 0 THEN 'same words' WHEN id % 3 = 1 THEN "
                     "concat('other', repeat(' ', int(id % 7)), 'words') ELSE concat('text ', id) END AS text "
                     "FROM range(900)")
    rows = exact_dedup.exact_groups(docs, capacity=5).collect()
    assert len(rows) == 900 and sum(r.kept for r in rows) == 302
    longest = min(i for i in range(900) if i % 3 == 1 and i % 7 == 6)
    assert {(r.keep_id, r.group_size) for r in rows if r.doc_id % 3 < 2} == {(0, 300), (longest, 300)}
    assert all((r.keep_id, r.group_size) == (r.doc_id, 1) for r in rows if r.doc_id % 3 == 2)
