"""Token operators against the tokenizer libraries, and packing against its promises."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings, strategies as st

from ingestwatch.llm import bpe, packing, token_counts

PARTS = st.sampled_from(["the", " ", "  ", "\n", "ing", "1", "!", "é", "😀", "\t", "'s", "<|endoftext|>", "er", "\x1d",
                         " ", "日", "x", ".", "T"])


@pytest.fixture(scope="module")
def library(tokenizers):
    from tokenizers import Tokenizer

    return lambda name: Tokenizer.from_file(f"{tokenizers}/{name}.json")


@pytest.fixture(scope="module")
def byte_level(library):
    return library("byte_bpe_50k")


@pytest.fixture(scope="module")
def pieces(tokenizers):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec(tokenizers):
    return bpe.ByteLevelCodec(f"{tokenizers}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_encoder(tokenizers):
    return packing.WordEncoder(f"{tokenizers}/word_bpe_49k.json")


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(PARTS, max_size=40))
def test_trie_encoding_equals_library(codec, byte_level, parts):
    text = "".join(parts)
    ids = codec.encode([text])[0]
    assert ids.tolist() == byte_level.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == text


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(max_codepoint=0x250) | st.sampled_from("abST'.,!ßÀÿİ\u0301 "), max_size=60))
def test_words_encoded_one_by_one_equal_whole_text(word_encoder, text):
    ids = word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert word_encoder.encode([text]) == [packing.packed(ids)]


@settings(max_examples=200, deadline=None)
@given(parts=st.lists(PARTS, max_size=200), chunk=st.integers(20, 90), overlap=st.integers(1, 30))
def test_spliced_chunks_equal_whole_text(pieces, parts, chunk, overlap):
    text = "".join(parts)
    assert token_counts.encode_long(pieces, text, chunk, overlap) == pieces.encode(text)


def test_words_in_use_are_encoded_once(tokenizers, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    codec, encoded = bpe.ByteLevelCodec(f"{tokenizers}/byte_bpe_50k.json"), []
    encode = codec.words.encode
    monkeypatch.setattr(codec.words, "encode", lambda words: encoded.extend(words) or encode(words))
    first = codec.encode(["one two three four"])
    again = codec.encode(["one two three four", "one five"])
    assert first[0].tolist() == again[0].tolist()
    assert sorted(encoded) == [" five", " four", " three", " two", "one"]


def test_windows_join_to_the_text():
    text = "ab cd  ef\n" * 50
    parts = bpe.windows(text, 7)
    assert "".join(parts) == text and len(parts) > 20


def test_token_counts_of_odd_rows(odd_docs, no_docs, odd_texts, tokenizers, pieces):
    model = f"{tokenizers}/piece_bpe_32k.model"
    found = Counter(map(tuple, token_counts.token_counts(odd_docs, model).collect()))
    sizes = [(i, len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in odd_texts]
    assert found == Counter((i, size, n, n > 4096) for i, size, n in sizes)
    assert token_counts.token_counts(no_docs, model).count() == 0


def test_round_trip_of_odd_rows(odd_docs, no_docs, odd_texts, tokenizers, library):
    own, file = library("byte_bpe_50k"), f"{tokenizers}/byte_bpe_50k.json"
    wanted = Counter()
    for doc_id, text in odd_texts:
        ids = own.encode(text or "", add_special_tokens=False).ids
        wanted[doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
               hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, bpe.bpe_round_trip(odd_docs, file).collect())) == wanted
    assert bpe.bpe_round_trip(no_docs, file).count() == 0


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, 60), max_size=12), capacity=st.integers(1, 100))
def test_fullest_equals_trying_all_subsets(lengths, capacity):
    sums = {0}
    for length in lengths:
        sums |= {s + length for s in sums if s + length <= capacity}
    taken = packing.fullest(dict(Counter(lengths)), capacity)
    assert sum(length * times for length, times in taken.items()) == max(sums)
    assert not Counter(taken) - Counter(lengths)


def test_packing_places_every_token_once(odd_docs, no_docs, odd_texts, tokenizers, library):
    file = f"{tokenizers}/word_bpe_49k.json"
    rows = packing.pack(odd_docs, file, size=512).collect()
    own, texts = library("word_bpe_49k"), defaultdict(list)
    for doc_id, text in odd_texts:
        ids = [*own.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        texts[doc_id].append(b"".join(i.to_bytes(4, "little") for i in ids))
    assert sum(r.length for r in rows) == sum(len(ids) // 4 for copies in texts.values() for ids in copies)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        assert any(len(ids) == 4 * row.doc_tokens
                   and zlib.crc32(ids[4 * row.start:4 * (row.start + row.length)]) == row.ids_crc32
                   for ids in texts[row.doc_id])
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512 and end & (end - 1) == 0  # full, or a power of two: nothing to pad
    assert packing.pack(no_docs, file).count() == 0
