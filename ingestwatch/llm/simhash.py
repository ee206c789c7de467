"""Near-duplicate texts by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints within ``distance`` bits agree in whole blocks of bits, since
the differing bits can't touch all blocks.  Distinct fingerprints meet in
buckets by such blocks.  A bucket is stored vertically: one bit plane for
each of the 64 positions, with one bit for each member.  Going through the
planes, carry-save counters hold the distances of all members to many
fingerprints at once, and a bucket is abandoned as soon as all of them exceed
the limit.  Each bucket reports its connected groups as links to one member,
never all pairs, and the links of all buckets are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestwatch.llm.common import boxed, documents, only_rows, stored
from ingestwatch.llm.components import components

SHINGLE, DISTANCE = 4, 4
SEED = 42
#: Members of a bucket compared at once; larger buckets are dealt out in pairs of parts.
TILE = 4096


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Majority of each bit over the hashes of all word shingles; zero without words."""
    import numpy as np
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII blanks part
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), "int64", len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts, ends = (ends - sizes + 1).tolist(), ends.tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], ">u8")
    ones = np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def within(fingerprints, distance: int = DISTANCE):
    """Bit matrix of the pairs that differ in at most ``distance`` (0 to 7) bits, 64 members to a word.

    None if no two members are that near.
    """
    import numpy as np

    n = len(fingerprints)
    words = -(-n // 64)
    bits = np.zeros((64, words * 64), "uint8")
    bits[:, :n] = np.unpackbits(fingerprints.astype(">u8").view("uint8").reshape(-1, 8), axis=1).T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    ones, twos, fours, over = (np.zeros((n, words), "uint64") for _ in range(4))
    # Places without a member count as too far from the start.
    over |= np.packbits(np.arange(words * 64) >= n, bitorder="little").view("<u8")
    for position in range(64):
        differs = planes[position] ^ np.where(bits[position, :n, None] == 1, ~np.uint64(0), np.uint64(0))
        carry = ones & differs
        ones ^= differs
        carry, twos = twos & carry, twos ^ carry
        over |= fours & carry
        fours ^= carry
        if position % 8 == 7:
            beyond = over.copy()
            for value in range(distance + 1, 8):
                beyond |= ((fours if value & 4 else ~fours) & (twos if value & 2 else ~twos)
                           & (ones if value & 1 else ~ones))
            if np.bitwise_count(~beyond).sum() == n:  # each is near itself alone
                return None
    return ~beyond


def groups(fingerprints, distance: int = DISTANCE) -> list[tuple[int, int]]:
    """(member, first member of its group) for each member of a bucket linked to an earlier one."""
    import numpy as np

    near = within(fingerprints, distance)
    if near is None:
        return []
    n = len(fingerprints)
    rows = np.unpackbits(near.view("uint8"), axis=1, bitorder="little")[:, :n].astype(bool)
    linked, unseen = [], rows.sum(axis=1) > 1
    for first in range(n):
        if not unseen[first]:
            continue
        unseen[first] = False
        waiting = [first]
        while waiting:
            found = np.flatnonzero(rows[waiting].any(axis=0) & unseen)
            unseen[found] = False
            waiting = found.tolist()
            linked += [(member, first) for member in waiting]
    return linked


def block_masks(blocks: int, distance: int = DISTANCE) -> list[int]:
    """Masks of which one at least covers only equal bits of two near fingerprints."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def near_links(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(a, b) links that join all near fingerprints of ``nodes`` (node, fingerprint; all distinct).

    The more fingerprints there are, the more bits a bucket's key has, so that
    buckets stay small; every choice finds every link.
    """
    count, blocks = nodes.count(), distance + 1
    while blocks < distance + 4 and count >> 64 * (blocks - distance) // blocks > TILE // 8:
        blocks += 1
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in block_masks(blocks, distance)]
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)))
    keyed = nodes.select("node", "fingerprint", F.explode(keys).alias("at")).select("node", "fingerprint", "at.*")
    hot = (keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > TILE)
           .select("mask", "key", F.ceil(F.col("size") / (TILE // 4)).cast("int").alias("parts")))
    # Any two parts of a large bucket meet in a tile of their own.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("part"))
    tiles = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        others, lambda x: F.least(x, F.col("part")) * F.col("parts") + F.greatest(x, F.col("part"))))
    dealt = (keyed.join(hot, ["mask", "key"], "left").withColumn("part", part)
             .withColumn("tile", F.explode(tiles)).select("mask", "key", "tile", "node", "fingerprint")
             .repartition("mask", "key", "tile").sortWithinPartitions("mask", "key", "tile", "node"))

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        def compare(rows):
            """Links of all whole buckets in ``rows``."""
            at = rows[["mask", "key", "tile"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]).any(axis=1)])
            node, prints = rows["node"].to_numpy(), rows["fingerprint"].to_numpy().view("uint64")
            found = [(node[a + i], node[a + j]) for a, b in zip(starts, np.r_[starts[1:], len(rows)]) if b - a > 1
                     for i, j in groups(prints[a:b], distance)]
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows[["mask", "key", "tile"]].iloc[-1]
            open_from = int((rows[["mask", "key", "tile"]] == last).all(axis=1).to_numpy().argmax())
            if open_from:
                yield compare(rows.iloc[:open_from])
            rest = rows.iloc[open_from:].reset_index(drop=True)
        if rest is not None:
            yield compare(rest)

    return dealt.mapInPandas(run, "a long, b long")


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with the ``fingerprint`` of each text, as a signed long; a null text counts as empty."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="uint64").astype("int64")

    return docs.withColumn("fingerprint", prints(F.coalesce("text", F.lit(""))))


def fingerprint_groups(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(fingerprint, node, component_id) of each distinct fingerprint; node is its smallest doc_id."""
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = components(near_links(nodes.where("node IS NOT NULL"), distance))
    return nodes.join(roots, "node", "left").select(
        "fingerprint", "node", F.coalesce("root", "node").alias("component_id"))


def near_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Fingerprint and group of each row: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``distance`` differing bits.  Texts without words have the
    fingerprint zero and are linked like any other.  A row without an id gets
    its group's id, or null if no row of its fingerprint has one; such
    fingerprints link nothing.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), shingle).drop("text"), "fingerprints")
    return prints.join(fingerprint_groups(prints, distance), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id."""
    rows = stored(with_fingerprint(boxed(docs), shingle).drop("text"), "fingerprinted")
    groups = fingerprint_groups(rows.select("doc_id", "fingerprint"), distance)
    first = groups.where(F.col("node").eqNullSafe(F.col("component_id"))).withColumnRenamed("node", "doc_id")
    return only_rows(rows, first, ["fingerprint"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents, by shingles of four words and at most four differing bits."""
    return near_groups(documents(spark, folder))
