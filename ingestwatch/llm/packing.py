"""Packing token sequences of documents into training windows with minimum bin slack.

Each task packs the documents it reads; no shuffle is needed.  A document's
full windows stand alone.  What remains of it waits in a pool bounded by its
tokens.  A window is filled with the multiset of waiting lengths whose sum
comes closest to its capacity, found by subset-sum dynamic programming over
bitsets: bit ``s`` of a stage says that lengths seen so far can add up to
``s``.  Going back through the stages gives how often each length is taken.
A gap that no multiset closes is filled by cutting one waiting piece, and
what is left at the end is cut into sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestwatch.llm.bpe import byte_letters
from ingestwatch.llm.common import documents

WINDOW = 4096
END_ID = 2
#: Tokens that wait in a task's pool before windows are filled from it.
POOL = 1 << 20
#: Distinct words a task remembers before it starts over; bounds its memory.
REMEMBERED = 500_000
#: Latin letters that no normalisation changes but for their case, then ASCII signs that aren't letters.
LETTERS_THEN_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@\[-`{-~]*)")

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to take each length so that the sum comes closest to ``capacity`` without passing it."""
    within = (1 << capacity + 1) - 1
    reach, stages = 1, []
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        stages.append((length, reach))
        more = reach
        for _ in range(min(counts[length], capacity // length)):
            more = more << length & within
            if not more:
                break
            reach |= more
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(stages):
        times = 0
        while not before >> total & 1:
            total, times = total - length, times + 1
        if times:
            taken[length] = times
    return taken


class WindowPacker:
    """Packs documents, given one at a time, into windows of ``size`` ids of four bytes."""

    def __init__(self, size: int = WINDOW, pool: int = POOL, first_sequence: int = 0):
        self.size, self.pool, self.sequence = size, pool, first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.tokens = 0

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            yield from self._sequence([(doc_id, start, ids[4 * start:4 * (start + self.size)], total)])
            start += self.size
        if start < total:
            self._wait((doc_id, start, ids[4 * start:], total))
        if self.tokens > self.pool:
            yield from self._fill(self.pool // 2)

    def finish(self) -> Iterator[tuple]:
        yield from self._fill(self.size - 1)
        rest = [piece for pieces in self.waiting.values() for piece in pieces]
        self.waiting, left = {}, self.tokens
        while left:
            length = 1 << left.bit_length() - 1
            pieces, missing = [], length
            while missing:
                head, tail = self._cut(rest.pop(), missing)
                pieces.append(head)
                missing -= len(head[2]) // 4
                if tail:
                    rest.append(tail)
            yield from self._sequence(pieces)
            left -= length
        self.tokens = 0

    def _wait(self, piece: tuple) -> None:
        self.waiting.setdefault(len(piece[2]) // 4, []).append(piece)
        self.tokens += len(piece[2]) // 4

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def _cut(self, piece: tuple, length: int) -> tuple[tuple, tuple | None]:
        doc_id, start, ids, total = piece
        if len(ids) <= 4 * length:
            return piece, None
        return (doc_id, start, ids[:4 * length], total), (doc_id, start + length, ids[4 * length:], total)

    def _fill(self, leave: int) -> Iterator[tuple]:
        """Fill whole windows until at most ``leave`` tokens wait."""
        while self.tokens > leave and self.tokens >= self.size:
            # The longest piece goes in first: it is the hardest to place later.
            pieces = [self._take(max(self.waiting))]
            gap = self.size - len(pieces[0][2]) // 4
            for length, times in fullest({k: len(v) for k, v in self.waiting.items()}, gap).items():
                pieces += [self._take(length) for _ in range(times)]
                gap -= length * times
            if gap:
                head, tail = self._cut(self._take(max(self.waiting)), gap)
                pieces.append(head)
                self._wait(tail)
            yield from self._sequence(pieces)

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            yield doc_id, start, length, zlib.crc32(ids), total, self.sequence, offset
            offset += length
        self.sequence += 1


class WordEncoder:
    """Token ids of texts by a tokenizer that works on lower-case words.

    It must never join text across a space or line end, nor letters with other
    signs, and must spell words by their bytes.  Each distinct word between
    spaces is encoded once.  Runs of Latin letters go straight to the
    tokenizer's BPE model; everything else takes all of the tokenizer's steps.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine's cores already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split_word = self.tokenizer.model.tokenize
        self.spelling = {byte: letter for letter, byte in byte_letters().items()}
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        self._learn(set().union(*cut) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def _learn(self, words: set[str]) -> None:
        known, others = self.known, []
        for word in words:
            found = LETTERS_THEN_SIGNS.fullmatch(word)
            if not found:
                others.append(word)
                continue
            letters, signs = found[1].lower(), found[2]
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.spelling)
            if signs not in known:
                known[signs] = packed(self.tokenizer.encode(signs, add_special_tokens=False).ids)
            known[word] = packed([token.id for token in self.split_word(letters)]) + known[signs]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False),
                               strict=True):
            known[word] = packed(found.ids)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, size: int = WINDOW) -> DataFrame:
    """Place every token of every document in a sequence of at most ``size`` tokens.

    One row per piece: (doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset).  A document's ids end with ``end_id``, so an empty
    or null text is one token long.  Repeated rows are packed each for
    itself; further columns are ignored.  Sequence ids are unique and, for
    the same input files, the same on every run.
    """
    def run(batches: Iterator) -> Iterator:
        import pandas as pd
        from pyspark import TaskContext

        encoder = WordEncoder(tokenizer_file)
        packer = WindowPacker(size, first_sequence=TaskContext.get().partitionId() << 40)
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        end = end_id.to_bytes(4, "little")

        def table(rows):
            return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.iloc[at:at + 512]
                encoded = encoder.encode(some["text"].tolist())
                ids = [None if missing else int(i) for i, missing in zip(some["doc_id"], some["doc_id"].isna())]
                yield table([row for doc_id, x in zip(ids, encoded, strict=True)
                             for row in packer.add(doc_id, x + end)])
        yield table(list(packer.finish()))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into windows of 4096 tokens of the 49,000-entry word vocabulary."""
    return pack(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
