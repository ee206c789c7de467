"""How much the sources of a language differ in the words they use.

Terms are counted inside the tasks without a Python object for each.  Short
terms are packed into one or two 64-bit words, radix-sorted and counted by
runs; long ones are sorted as bytes, in a bucket for each range of lengths.
The counts then give every source of a language a share for each common term,
and the shares are compared source by source and term by term.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ingestwatch.llm.common import documents, stored

#: Documents of its language that must hold a term, what is added to each count, and the terms listed of a source.
MIN_DOCS, ADDED, LISTED = 30, 5, 50
SCALE = 1_000_000_000
#: Text counted at once, in bytes (a longer one is taken whole), counts a task holds, and shares compared at once.
CHUNK, ROWS, CELLS = 1 << 22, 1 << 20, 1 << 16
#: Bytes of the longest term that is packed into words.
PACKED = 16

KEYS = ["lang", "source", "term"]

#: What each byte counts as: a-z for ASCII letters, itself beyond ASCII, zero where a term ends.
FOLD = bytes(b if b > 127 or chr(b).isalpha() else 0 for b in range(256)).lower()


def packed(data, starts, sizes, length: int) -> list:
    """Terms of ``length`` bytes at most as one or two 64-bit words, filled up with zeros."""
    import numpy as np

    words = []
    for first in range(0, length, 8):
        word = np.lib.stride_tricks.sliding_window_view(data, 8)[starts + first].view(">u8").ravel().astype("uint64")
        unused = (8 * np.clip(8 + first - sizes, 0, 7)).astype("uint64")
        words.append(word >> unused << unused)
    return words


def radix_order(words: list, length: int):
    """Stable order of packed terms, by two bytes at a time."""
    import numpy as np

    order = np.arange(len(words[0]))
    for pair in reversed(range(-(-length // 2))):
        digits = (words[pair // 4] >> np.uint64(48 - pair % 4 * 16)).astype("uint16")
        order = order[np.argsort(digits[order], kind="stable")]  # a radix sort for numbers of this size
    return order


def equal_terms(data, starts, sizes) -> Iterator:
    """For each bucket of lengths: (terms in a stable order, whether each differs from the one before)."""
    import numpy as np

    length, longest = 0, sizes.max(initial=0)
    while length < longest:
        shorter, length = length, length + 2 if length < PACKED else 2 * length
        at = np.flatnonzero((sizes > shorter) & (sizes <= length))
        if not len(at):
            continue
        if length <= PACKED:
            keys = packed(data, starts[at], sizes[at], length)
            order = radix_order(keys, length)
        else:
            inside = np.arange(length) < sizes[at, None]
            term = np.zeros(inside.shape, "uint8")
            term[inside] = data[spans(starts[at], sizes[at])]
            keys = [term.view(f"S{length}").ravel()]
            order = np.argsort(keys[0], kind="stable")
        fresh = np.ones(len(at), bool)
        fresh[1:] = np.logical_or.reduce([key[order[1:]] != key[order[:-1]] for key in keys])
        yield at[order], fresh


def spans(starts, sizes):
    """The places of all bytes of some terms, one term after the other."""
    import numpy as np

    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def count_runs(texts, groups):
    """Terms of an Arrow array of texts that is ordered by group: (text, count, docs, terms).

    There is one entry for each term of a group: a text that holds it, its
    occurrences, the texts that hold it, and the terms as an Arrow array.
    """
    import numpy as np
    import pyarrow as pa

    ends = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], "int32", len(texts) + 1, 4 * texts.offset)))
    from_byte = np.frombuffer(texts.buffers()[1], "int32", 1, 4 * texts.offset)[0]
    raw = np.frombuffer(texts.buffers()[2], "uint8", ends[-1], from_byte)
    data = np.concatenate([np.frombuffer(FOLD, "uint8")[raw], np.zeros(PACKED, "uint8")])
    edges = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    text = np.searchsorted(ends, starts, "right")
    found = [np.zeros((3, 0), "int64")]
    for order, fresh in equal_terms(data, starts, sizes):
        owner = text[order]
        new_text, new_group = fresh.copy(), fresh.copy()
        new_text[1:] |= owner[1:] != owner[:-1]
        new_group[1:] |= groups[owner[1:]] != groups[owner[:-1]]
        runs = np.flatnonzero(new_group)
        found.append([order[runs], np.diff(np.r_[runs, len(order)]), np.add.reduceat(new_text, runs, dtype="int64")])
    first, count, docs = np.concatenate(found, axis=1)
    offsets = np.r_[0, np.cumsum(sizes[first])].astype("int32")
    terms = pa.Array.from_buffers(pa.string(), len(first), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[spans(starts[first], sizes[first])])])
    return text[first], count, docs, terms


def summed(tables: list):
    """Arrow tables of counted terms as one, with one row for each term of a group."""
    import pyarrow as pa

    return pa.concat_tables(tables).group_by(KEYS, use_threads=False).aggregate(
        [("count", "sum"), ("docs", "sum")]).rename_columns([*KEYS, "count", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs): a term's occurrences in a group, and the group's documents that hold it.

    Each task gives a row for its share of a term; only their sums count.
    """
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        held = []
        for batch in batches:
            chunk = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype="int64") // CHUNK
            group = pc.rank(pc.binary_join_element_wise(batch["lang"], batch["source"], "\0"), tiebreaker="min")
            order = np.lexsort((group.to_numpy(), chunk))
            for rows in np.split(order, np.flatnonzero(np.diff(chunk)) + 1):
                text, count, held_by, terms = count_runs(batch["text"].take(pa.array(rows)), group.to_numpy()[rows])
                of = pa.array(rows[text])
                held.append(pa.table({"lang": batch["lang"].take(of), "source": batch["source"].take(of),
                                      "term": terms, "count": count, "docs": held_by}))
                if sum(map(len, held)) > ROWS:
                    held = [summed(held)]
                    if len(held[0]) > ROWS // 2:  # too many different terms to wait for more of them
                        yield from held.pop().to_batches()
        if held:
            yield from summed(held).to_batches()

    # A blank behind each text keeps its last term apart from the next text.
    texts = docs.select(*groups_of(docs), F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))
    return texts.mapInArrow(run, "lang string, source string, term string, count long, docs long")


def groups_of(docs: DataFrame) -> list[Column]:
    return [F.coalesce(docs[name].cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]


def share(count: str, total: str) -> Column:
    """Share of a term in billionths, each count raised by ``ADDED``; null in a language without common terms."""
    return F.expr(f"1 + cast({count} + {ADDED} AS decimal(20, 0)) * {SCALE} div nullif({total} + {ADDED} * terms, 0)")


def divergence(docs: DataFrame) -> DataFrame:
    """Differences of the sources of each language: (lang, source, part, item, value, rank).

    Part ``pair`` gives the distance of a source to each other one, summed over
    the common terms of the language; part ``term`` lists the terms that the
    source uses most above the language as a whole.  A null text, language or
    source counts as empty; repeated rows count as documents of their own.
    """
    # Most terms are rare: they go before the counts of a source are summed up.
    same = Window.partitionBy("term", "lang")
    kept = stored(term_counts(docs).withColumn("docs", F.sum("docs").over(same))
                  .withColumn("lang_count", F.sum("count").over(same)).where(F.col("docs") >= MIN_DOCS)
                  .groupBy(*KEYS, "lang_count").agg(F.sum("count").alias("count")), "common-terms")
    every = docs.select(*groups_of(docs)).distinct()
    langs = (every.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
             .join(kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total")),
                   "lang", "left"))
    totals = stored(every.join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang").fillna(0), "source-totals")
    shares = kept.join(totals, ["lang", "source"]).withColumn("p", share("count", "total"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.withColumn("value", F.col("p") - share("lang_count", "lang_total")).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LISTED))
    pairs = (distances(shares, totals).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(order)))
    return pairs.union(terms)


def distances(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed differences of the shares of any two sources of a language.

    The terms of a language are dealt into parts of bounded size; each part
    gets one more row for every source, with the share of a term it lacks.
    """
    # A part has as many terms as sources at least, or its sums would outnumber its shares.
    parts = F.ceil((F.col("terms") * F.col("sources") + 1) / F.greatest(F.lit(CELLS), F.col("sources") ** 2))
    dealt = shares.select("lang", F.pmod(F.xxhash64("term"), parts).alias("part"), "source", "term", "p")
    absent = totals.select("lang", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "source",
                           F.lit(None).cast("string").alias("term"), F.coalesce(share("0", "total"), F.lit(0)).alias("p"))

    def compare(rows):
        import numpy as np
        import pandas as pd

        lacks = rows["term"].isna()
        sources = rows[lacks].set_index("source")["p"].sort_index()
        held = rows[~lacks]
        term, names = pd.factorize(held["term"])
        table = np.repeat(sources.to_numpy()[:, None], len(names), axis=1)
        table[sources.index.get_indexer(held["source"]), term] = held["p"]
        found = [pd.DataFrame({"lang": rows["lang"].iloc[0], "source": source, "item": sources.index,
                               "value": np.abs(table - own).sum(axis=1)}).drop(index=i)
                 for i, (source, own) in enumerate(zip(sources.index, table, strict=True))]
        return pd.concat(found)

    sums = dealt.union(absent).groupBy("lang", "part").applyInPandas(
        compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents differ, language by language."""
    return divergence(documents(spark, folder))
