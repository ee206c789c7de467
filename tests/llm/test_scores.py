"""Classifiers by held-out accuracy on made-up documents, and their rules on single texts."""

from __future__ import annotations

import pytest

from ingestwatch.llm import quality, toxicity
from ingestwatch.llm.common import boxed, labelled_texts, shard


@pytest.fixture(scope="module")
def lexicon(made_up_labels):
    return toxicity.learn_lexicon(*made_up_labels)


def held_out(docs, labels, scored, label, shards, part):
    rows = (scored.join(labels.where("doc_id IS NOT NULL").dropDuplicates(), "doc_id")
            .where(shard("doc_id", shards) == part).select(label, "score").collect())
    return sum((r.score >= 0.3) == bool(r[label]) for r in rows) / len(rows)


def test_toxicity_of_held_out_documents(made_up_labels, lexicon):
    docs, labels = made_up_labels
    scored = toxicity.with_toxicity(docs, lexicon)
    assert held_out(docs, labels, scored, "toxic", toxicity.SHARDS, toxicity.HELD_OUT) == 1.0


def test_quality_of_held_out_documents(made_up_labels):
    docs, labels = made_up_labels
    scored = quality.with_quality(docs, quality.train_quality(docs, labels))
    assert held_out(docs, labels, scored, "quality", quality.SHARDS, quality.HELD_OUT) > 0.95


def test_folding_exceptions_and_length():
    lexicon = toxicity.Lexicon({"zorgsnatch": 5.0, "trash": 3.0}, curve=(-4.0, 2.0, 2.0)).compile()
    plain, clean = lexicon.features("you zorgsnatch"), (0.0, 0.0)
    assert plain > clean
    assert lexicon.features("you z0rg5nаtch") == plain  # digits, and a Cyrillic а
    assert lexicon.features("overzorgsnatch") == clean  # terms start words
    assert lexicon.features("put it in the trash can") == clean
    assert lexicon.features("you trash")[0] > 0
    assert lexicon.features("you zorgsnatch " + "and so on " * 300)[1] < plain[1]


def test_scores_of_odd_rows(odd_docs, no_docs, made_up_labels, lexicon):
    weights = quality.train_quality(*made_up_labels)
    for score in (lambda d: toxicity.with_toxicity(d, lexicon), lambda d: quality.with_quality(d, weights)):
        rows = score(boxed(odd_docs)).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert {r.row.score for r in rows} == {1.5}
        assert len({r.score for r in rows if not r.text}) == 1
        assert score(boxed(no_docs)).count() == 0


def test_training_without_labels(odd_docs, made_up_labels):
    none = made_up_labels[1].where("false")
    assert not toxicity.learn_lexicon(odd_docs, none).weights
    assert not quality.train_quality(odd_docs, none).any()


def test_an_id_on_many_rows_trains_once(spark):
    docs = spark.range(3000).selectExpr("least(id, 5) AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(10).selectExpr("id AS doc_id", "1 AS toxic")
    first, again = (sorted(labelled_texts(rows, labels, "toxic", -1, 4, 100).collect())
                    for rows in (docs, docs.repartition(7)))
    assert [r.doc_id for r in first] == list(range(6))
    assert first == again
