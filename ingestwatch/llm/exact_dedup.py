"""Exact deduplication of texts through an extendible-hash index.

Texts count as equal when they are the same bytes after ASCII white space is
deleted.  A directory of buckets is built from the hashes of all texts: every
bucket that holds too many is split by one more leading bit of the hash,
doubling its depth until each fits.  Each text then goes to the task that owns
its bucket, where texts with one hash are compared by their bytes.  Hashes
that very many rows share can't be split by more bits, so their copies are
dealt out over several pages of the bucket, each of which leaves one text, and
these texts are compared again.  All rows then look up their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestwatch.llm.common import boxed, documents, only_rows, stored

BLANKS = " \t\n\v\f\r"
#: Rows a bucket may hold before it is split, and the leading bits that the directory has.
BUCKET_ROWS = 64
MOST_BITS = 16
#: A page of a common hash holds a bucket's rows, or this part of all rows if that is more.
PAGE_SHARE = 10_000


def _hashed(docs: DataFrame, *columns) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, BLANKS, "")
    return docs.select(*columns, F.length(text).alias("n_chars"), bare.alias("bare"),
                       F.xxhash64(bare).alias("key"))


def _leading(bits, key: str = "key"):
    """The leading ``bits`` bits of a 64-bit key (a column or a number)."""
    cell = F.shiftrightunsigned(key, 64 - MOST_BITS)
    return F.floor(cell / F.pow(F.lit(2.0), MOST_BITS - bits)).cast("int")


def bucket_directory(entries: DataFrame, capacity: int = BUCKET_ROWS) -> DataFrame:
    """(cell, depth, bucket, parts): for each value of the most leading bits, the bucket it lies in.

    A bucket is the shortest run of leading bits that at most ``capacity``
    entries share.  Where even the most bits leave more, its entries are
    split further into ``parts`` by the rest of the hash.  At most 65,536 rows.
    """
    cells = entries.groupBy(_leading(MOST_BITS).alias("cell")).agg(F.count(F.lit(1)).alias("entries"))
    depths = cells.select("cell", "entries", F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS))).alias("depth"))
    bucket = F.floor(F.col("cell") / F.pow(F.lit(2.0), MOST_BITS - F.col("depth"))).cast("int")
    held = depths.withColumn("bucket", bucket)
    sizes = held.groupBy("depth", "bucket").agg(F.sum("entries").alias("size"))
    fitting = sizes.where((F.col("size") <= capacity) | (F.col("depth") == MOST_BITS))
    slot = F.struct("depth", "bucket", F.ceil(F.col("size") / capacity).alias("parts"))
    # There are at most 131,071 buckets of all depths; the shallow ones hold most cells, so these stay where they are.
    return (held.join(F.broadcast(fitting), ["depth", "bucket"]).groupBy("cell").agg(F.min(slot).alias("slot"))
            .select("cell", "slot.*"))


def common_keys(rows: DataFrame, capacity: int = BUCKET_ROWS) -> DataFrame:
    """(key, pages): hashes with more rows than a page holds, and how many pages they need.

    A page holds at least one ``PAGE_SHARE``-th of all rows, so there are
    never more than that many common hashes, nor twice as many pages.
    """
    page = max(capacity, rows.count() // PAGE_SHARE)
    return (rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / page).cast("int").alias("pages"))
            .where(F.col("pages") > 1))


def _paged(rows: DataFrame, common: DataFrame) -> DataFrame:
    """``rows`` with the number of pages of their hash and the page that their id puts them on."""
    pages = F.coalesce("pages", F.lit(1))
    return rows.join(F.broadcast(common), "key", "left").withColumns(
        {"pages": pages, "page": F.pmod(F.xxhash64("doc_id"), pages).cast("int")})


def _index(docs: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows without their texts, the common hashes, and one entry per distinct text."""
    rows = stored(_hashed(docs, "doc_id").select("doc_id", "key", "n_chars", F.sha2("bare", 256).alias("text_sha256")),
                  "dedup-rows")
    common = stored(common_keys(rows, capacity), "dedup-common")
    directory = stored(bucket_directory(rows.join(F.broadcast(common), "key", "left_anti"), capacity),
                       "dedup-directory")
    owner = ["depth", "bucket", "part", "page"]
    # A cell that only common hashes fall into has no bucket; their pages are enough.
    placed = (_paged(_hashed(docs, "doc_id"), common).withColumn("cell", _leading(MOST_BITS))
              .join(F.broadcast(directory), "cell", "left")
              .withColumn("part", F.pmod("key", F.coalesce("parts", F.lit(1)))))
    # Grouping by the text itself compares bytes, so texts whose hashes collide stay apart.
    met = (placed.repartition(*owner).groupBy(*owner, "key", "bare", "n_chars", "pages")
           .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    entries = stored(met.select("key", F.sha2("bare", 256).alias("text_sha256"), "n_chars", "first_id", "copies",
                                F.when(F.col("pages") > 1, F.col("bare")).alias("paged_text")), "dedup-entries")
    best = F.max_by("first_id", F.struct("n_chars", F.col("first_id").isNotNull(), -F.col("first_id")))
    # Texts that met on several pages are compared once more.
    groups = (entries.groupBy("key", "text_sha256", "paged_text", "n_chars")
              .agg(F.min("first_id").alias("first_id"), F.sum("copies").alias("copies"))
              .groupBy("key", "text_sha256", "paged_text")
              .agg(best.alias("keep_id"), F.max("n_chars").alias("n_chars"), F.sum("copies").alias("group_size")))
    return rows, common, stored(groups.drop("paged_text"), "dedup-index")


def copy_index(docs: DataFrame, capacity: int = BUCKET_ROWS) -> DataFrame:
    """One row per distinct text: (key, text_sha256, keep_id, n_chars, group_size)."""
    return _index(docs, capacity)[2]


def exact_groups(docs: DataFrame, capacity: int = BUCKET_ROWS) -> DataFrame:
    """Group and decision for each row: (doc_id, keep_id, group_size, kept, text_sha256).

    Of equal texts the one with the most characters before white space was
    deleted stays, then the smallest doc_id; a row without an id stays only
    if its group has none with an id among its longest texts.  A null text
    counts as empty.  Rows that share text, length and id are marked kept
    together; ``drop_copies`` leaves one of them.
    """
    rows, common, index = _index(docs, capacity)
    # A common text's group is found on each of its pages, so its rows are never joined in one task.
    groups = (index.join(F.broadcast(common), "key", "left")
              .withColumn("page", F.explode(F.sequence(F.lit(0), F.coalesce("pages", F.lit(1)) - 1)))
              .select("key", "page", "text_sha256", "keep_id", "group_size", F.col("n_chars").alias("longest")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("longest"))
    return _paged(rows, common).join(groups, ["key", "page", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that which ``exact_groups`` marks as kept."""
    kept = copy_index(docs).withColumnRenamed("keep_id", "doc_id")
    rows = boxed(docs).withColumns({"text_sha256": F.sha2(F.translate("text", BLANKS, ""), 256),
                                    "n_chars": F.length("text")})
    return only_rows(rows, kept, ["text_sha256", "n_chars"])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among the documents; one row for each document, dropped ones too."""
    return exact_groups(documents(spark, folder))
