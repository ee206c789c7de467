"""Byte-level BPE encoding and decoding that shares work between words with equal prefixes.

A text is cut into segments that are encoded independently of each other, and
each distinct segment is encoded once a task.  The words of new segments are
taken in sorted order.  Each prefix of a word has one state: the last token
of its encoding.  That token is the one ending there which may follow the
last token of the prefix before it.  A word keeps the states of the prefix
that it shares with the word before, so that prefix is encoded once, and its
tokens are read off the states backwards.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from functools import cache

from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestwatch.llm.common import documents, map_texts

#: Distinct segments a task remembers before it forgets those not in use; bounds its memory.
REMEMBERED = 500_000
#: Characters of a text that are cut into segments at a time.
WINDOW = 1 << 20
MARK = "\x01"
#: What the quick cut into segments can't take: the mark, runs of white space, and its rarer kinds.
UNEVEN = [MARK, "  ", "\n\n", " \n", "\n ",
          *(chr(i) for i in range(0x3001) if chr(i).isspace() and chr(i) not in " \n")]
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, mapped to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixEncoder:
    """BPE over words by the last token of each prefix.

    Words and vocabulary entries are strings with one character for each byte.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.vocab = vocab
        self.longest = max(map(len, vocab))
        self.size = {i: len(t) for t, i in vocab.items()}
        #: Rank of the merge that makes a token (-1: a single letter), and its two parts.
        self.rank = dict.fromkeys(vocab.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.joined[pair] = rank
            if whole not in self.parts:
                self.parts[whole], self.rank[whole] = pair, rank
        self.may_follow = cache(self._may_follow)

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side.

        The merges that made the two tokens are undone, latest first.  If a
        merge across the border would have come before one that is undone,
        the tokens can't both arise.
        """
        before = len(self.joined)
        while True:
            across = self.joined.get((left, right))
            if across is not None and across < before:
                return False
            if self.rank[left] < 0 and self.rank[right] < 0:
                return True
            if self.rank[left] > self.rank[right]:
                # The left token's merge goes first on a tie with one across the border.
                before, left = self.rank[left], self.parts[left][1]
            else:
                before, right = self.rank[right] + 1, self.parts[right][0]

    def encode(self, words: set[str]) -> dict[str, list[int]]:
        """Token ids of each word."""
        found, last, before = {}, [], ""
        vocab, size, may_follow, longest = self.vocab.get, self.size, self.may_follow, self.longest
        for word in sorted(words):
            shared = 0
            for letter, other in zip(word, before):
                if letter != other:
                    break
                shared += 1
            del last[shared:]
            start = shared - size[last[-1]] if last else 0
            for end in range(shared + 1, len(word) + 1):
                # Only one token fits; often it is the token before, grown by this letter, or else a short one.
                token = vocab(word[start:end])
                if token is None or start and not may_follow(last[start - 1], token):
                    for start in range(end - 1, max(0, end - longest) - 1, -1):
                        token = vocab(word[start:end])
                        if token is not None and (not start or may_follow(last[start - 1], token)):
                            break
                    else:
                        raise ValueError(f"the vocabulary can't spell {word[:end]!r}")
                last.append(token)
            ids, at = [], len(word)
            while at:
                ids.append(last[at - 1])
                at -= size[last[at - 1]]
            found[word] = ids[::-1]
            before = word
        return found


class TokenTexts:
    """What each token id stands for, joined for whole id arrays at once."""

    def __init__(self, texts: dict[int, bytes]):
        import numpy as np

        size = max(texts) + 1
        self.sizes = np.array([len(texts.get(i, b"")) for i in range(size)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all = np.frombuffer(b"".join(texts.get(i, b"") for i in range(size)), "uint8")

    def join(self, ids) -> bytes:
        import numpy as np

        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        return self.all[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


def single_bytes(text: str) -> str:
    """``text`` in UTF-8 with one character for each byte."""
    return text.encode().decode("latin-1")


class ByteLevelCodec:
    """Encodes texts to token ids and back, as the tokenizer file describes."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        self.split = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
        vocab = described["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in described["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        letters = byte_letters()
        spelled = {i: bytes(map(letters.__getitem__, t)) for t, i in vocab.items() if t not in self.special}

        def plain(token: str) -> str:
            return bytes(map(letters.__getitem__, token)).decode("latin-1")

        self.words = PrefixEncoder({t.decode("latin-1"): i for i, t in spelled.items()},
                                   [(plain(a), plain(b)) for a, b in merges])
        spelled |= {i: t.encode() for t, i in self.special.items()}
        self.texts = TokenTexts(spelled)
        self.decimals = TokenTexts({i: b"%d," % i for i in spelled})
        self.known: dict[str, bytes] = {}

    def segments(self, text: str) -> list[str]:
        """Parts of a text that are encoded independently of each other; joined, they give the text."""
        if not any(x in text for x in UNEVEN):
            return text.replace(" ", f"{MARK} ").replace("\n", f"{MARK}\n{MARK}").split(MARK)
        # Runs of white space or rare kinds of it: cut into words at once.
        parts, at = [], 0
        for special in [*self.specials.finditer(text), None]:
            parts += self._words(text[at:special.start() if special else len(text)])
            if special:
                parts.append(special[0])
                at = special.end()
        return parts

    def _words(self, text: str) -> list[str]:
        """The words that BPE works on; letters with marks after them need no full split."""
        word = text.rstrip(".,!?;:")
        if word.removeprefix(" ").isalpha():
            return [word, text[len(word):]] if len(word) < len(text) else [text]
        return [text[a:b] for _, (a, b) in self.split(text)] if text else []

    def _learn(self, segments: set[str]) -> None:
        """Encode new segments; those of their words that aren't known yet share one trie."""
        known, cut = self.known, {}
        special = self.specials.search(MARK.join(segments))
        for segment in segments:
            if not special:
                cut[segment] = self._words(segment)
                continue
            parts, at = [], 0
            for special in self.specials.finditer(segment):
                parts += [*self._words(segment[at:special.start()]), special[0]]
                known[special[0]] = struct.pack("<I", self.special[special[0]])
                at = special.end()
            cut[segment] = parts + self._words(segment[at:])
        new = {single_bytes(w): w for parts in cut.values() for w in parts if w not in known}
        for word, ids in self.words.encode(set(new)).items():
            known[new[word]] = struct.pack(f"<{len(ids)}I", *ids)
        for segment, parts in cut.items():
            if segment not in known:
                known[segment] = b"".join(map(known.__getitem__, parts))

    def encode(self, texts: list[str]) -> list:
        """Token ids of each text, as arrays."""
        import numpy as np

        cut = [[self.segments(part) for part in windows(text)] for text in texts]
        used = set().union(*(segments for parts in cut for segments in parts))
        if len(self.known) > REMEMBERED:
            # Words that are still in use are likely to come again.
            self.known = {s: self.known[s] for s in used & self.known.keys()}
        if new := used - self.known.keys():
            self._learn(new)
        of = self.known.__getitem__
        return [np.frombuffer(b"".join(b"".join(map(of, segments)) for segments in parts), "<u4")
                for parts in cut]

    def decode(self, ids) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return self.texts.join(ids).decode("utf-8", "replace")


def windows(text: str, size: int = WINDOW) -> list[str]:
    """``text`` in parts of about ``size`` characters, cut before a space between two words."""
    parts, at = [], 0
    while len(text) - at > size and (cut := BETWEEN_WORDS.search(text, at + size)):
        parts.append(text[at:cut.start()])
        at = cut.start()
    return [*parts, text[at:]]


def bpe_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode each text and decode it again: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    ``ids_sha256`` is the digest of the decimal ids joined by commas.  A null
    text counts as empty: no tokens, and the digest of an empty string twice.
    Repeated rows give repeated results; further columns are ignored.
    """
    def make():
        import pandas as pd

        codec = ByteLevelCodec(tokenizer_file)

        def digests(batch):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], codec.encode(batch["text"].tolist()), strict=True):
                rows.append((doc_id, len(ids),
                             hashlib.sha256(codec.decimals.join(ids)[:-1]).hexdigest(),
                             hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            return pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

        return digests

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_texts(rows, make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the documents with the 50,000-entry byte vocabulary in ``TOKENIZER_DIR``."""
    return bpe_round_trip(documents(spark, folder),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
