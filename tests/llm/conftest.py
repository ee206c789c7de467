from __future__ import annotations

import os

import pytest

LONG = "a long text of many common words " * 4000


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Made-up rows: nulls, empty, blank and very long texts, repeated rows, special strings."""
    texts = [None, "", " \n\t ", "one", "Hello  World\n\nagain", "Hello World again", LONG, "naïve 日本語 🎉 ́x",
             "a\x00b \x1c c d", "it's <|endoftext|> here <s>", "x" * 5000, "The cat sat on the mat by the door"]
    rows = [(i, text) for i, text in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "a row without an id"), (None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd rows with further columns, some named like those the operators make."""
    rows = [(*row, "x", 1.5, 7, "k") for row in odd_texts]
    return spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint string, score double, n_chars long, same_id string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def made_up_labels(spark):
    """200 made-up documents: every fifth is abusive, every fourth is junk."""
    docs, labels = [], []
    for i in range(200):
        words = [f"word{(i * 7 + j) % 90}" for j in range(40)]
        if i % 5 == 0:
            words[10:10] = ["grumblefink", "you", "zorgsnatch"]
        if i % 4 == 0:
            words = [w + "%%%" for w in words]
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame([*labels, labels[0], (None, 1, 1), (5000, None, None)],
                                  "doc_id long, quality int, toxic int"))
