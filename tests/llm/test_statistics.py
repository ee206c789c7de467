"""Quality rules, ranked search and source audit against versions that follow their definitions word by word.

All texts, labels and queries here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ingestwatch.llm import quality_rules, ranked_search, source_audit
from ingestwatch.llm.common import shard

VOCABULARY = ["the", "a", "of", "Zoë", "naïve", "x", "über", "term", "Internationalisation", "日本語", "42", "longerword",
              "ab", "abc", "eightlet", "ninelette", "sixteenletterswo", "seventeenletters1", "seventeenletterss", "É" * 40]


@pytest.fixture(scope="module")
def mixed_docs(spark):
    """Texts of all lengths in two languages and three sources, with repeated rows, nulls and clashing columns."""
    pick = random.Random(5)
    rows = []
    for i in range(160):
        n = pick.choice([0, 1, 5, 30, 60])
        words = [pick.choice(VOCABULARY[: 6 + i % 15]) + pick.choice(["", "", ",", "!", "\n"]) for _ in range(n)]
        rows.append((i, pick.choice([" ", "\t", "-"]).join(words), pick.choice(["en", "de", None]),
                     pick.choice(["s1", "s2", "ß3", None])))
    rows += [rows[7], rows[7], (900, None, "en", "s1"), (901, "", "xx", "alone"), (None, "the term of no id", "en", "s1"),
             (902, "the longerword " * 9000, "en", "s2")]
    return spark.createDataFrame([(*row, 1, "r", 2.0) for row in rows],
                                 "doc_id long, text string, lang string, source string, n int, rules string, score double"
                                 ).repartition(5)


def test_counts_of_the_rules(mixed_docs, made_up_labels):
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def counts(text):
        words = word.findall(text)
        places = defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        covered = {i + j for found in places.values() if len(found) > 1 for i in found for j in range(5)}
        lines = [line for line in text.split("\n") if word.search(line)]
        again = sum(line in lines[:i] for i, line in enumerate(lines)) if len(lines) < 1000 else 0
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))

    trees = quality_rules.train_rules(*made_up_labels)
    rows = quality_rules.with_rules(mixed_docs, trees).select("text", "n", "rules.*").collect()
    assert len(rows) == 166
    for row in rows:
        found = counts(row.text or "")
        assert found == tuple(row[name] for name in quality_rules.COUNTS)
        assert row.base_failed == (found[0] < 10 or 100 * found[4] > 20 * found[0])
        assert not (row.base_failed and row.kept) and 0 <= row.score <= 1 and row.n == 1
    assert quality_rules.with_rules(mixed_docs.where("false"), trees).count() == 0


def test_repeated_words_in_a_large_vocabulary():
    codes = np.arange(20_000)
    assert quality_rules.repeated(codes) == 0
    codes[15_000:15_006] = codes[100:106]
    assert quality_rules.repeated(codes) == 12
    assert quality_rules.repeated(np.zeros(6, "int64")) == 6
    assert quality_rules.repeated(np.zeros(5, "int64")) == 0


def test_rules_judge_held_out_documents(made_up_labels):
    docs, labels = made_up_labels
    judged = quality_rules.with_rules(docs, quality_rules.train_rules(docs, labels))
    held_out = shard("doc_id", quality_rules.SHARDS) == quality_rules.HELD_OUT
    rows = (judged.join(labels.where("doc_id IS NOT NULL").dropDuplicates(), "doc_id").where(held_out)
            .select("quality", "rules.score").collect())
    assert len(rows) > 20 and all((row.score >= quality_rules.THRESHOLD) == bool(row.quality) for row in rows)


def test_scores_never_rise_with_a_worse_statistic():
    random_rows = np.random.default_rng(3)
    rows = random_rows.random((3000, len(quality_rules.FEATURES)))
    signs = list(quality_rules.FEATURES.values())
    # Labels that mostly rise with the statistics, against what the trees may learn.
    labels = (rows[:, 2] + rows[:, 4] * rows[:, 1] + random_rows.normal(0, 0.3, 3000) > 0.9).astype("float64")
    held, free = (quality_rules.Trees(rows, labels, rule) for rule in (signs, [0] * len(signs)))

    def largest_rise(trees, feature):
        probe = rows[:200].copy()
        scores = []
        for at in np.linspace(-0.1, 1.1, 40):
            probe[:, feature] = at
            scores.append(trees.score(probe))
        return np.diff(scores, axis=0).max()

    bound = [feature for feature, sign in enumerate(signs) if sign < 0]
    assert all(largest_rise(held, feature) <= 1e-12 for feature in bound)
    assert max(largest_rise(free, feature) for feature in bound) > 0.1


def test_trees_without_labels(mixed_docs, made_up_labels):
    trees = quality_rules.train_rules(mixed_docs, made_up_labels[1].where("false"))
    assert set(trees.score(np.random.default_rng(0).random((5, len(quality_rules.FEATURES))))) == {0.5}


def brute_search(docs, items, keep):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item_id, wanted in items.items():
        found = []
        for doc_id, c in held:
            length = 100 - 50 + 50 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in set(terms(wanted)) if c[t])
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:keep], 1))


@pytest.mark.parametrize("keep,block", [(3, 10_000), (50, 17)])
def test_search_finds_the_best_documents(spark, mixed_docs, monkeypatch, keep, block):
    monkeypatch.setattr(ranked_search, "QUERIES", 4)  # several passes
    many = " ".join(f"w{i}" for i in range(150)) + " naïve x ab abc"
    texts = [(1, "The Zoë-term"), (2, "a of, 日本語 42"), (3, many), (4, "nothing found"), (5, "..."), (6, None),
             (7, "longerword the"), (7, "eightlet"), (None, "the"), (8, "abc abc abc")]
    items = spark.createDataFrame([(*row, "x") for row in texts], "item_id long, text string, doc_id string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        found = ranked_search.search(mixed_docs, items, keep).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    joined = {i: " ".join(t for j, t in texts if j == i and t) for i, _ in texts if i}
    expected = list(brute_search([(r.doc_id, r.text) for r in mixed_docs.collect()], joined, keep))
    assert sorted(map(tuple, found)) == sorted(expected)
    assert ranked_search.search(mixed_docs.where("false"), items).count() == 0
    assert ranked_search.search(mixed_docs, items.where("false")).count() == 0


def brute_audit(docs, min_docs):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    groups, df = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        counts = Counter(term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        groups[lang or "", source or ""].update(counts)
        df[lang or ""].update(list(counts))
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in df[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {source: shares(counts) for (of, source), counts in groups.items() if of == lang}
        whole = shares(sum((counts for (of, _), counts in groups.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if groups[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                yield from ((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("chunk,rows,cells", [(1 << 22, 1 << 21, 1 << 16), (500, 40, 4)])
def test_audit_compares_sources(mixed_docs, monkeypatch, chunk, rows, cells):
    for name, value in (("MIN_DOCS", 12), ("CHUNK", chunk), ("ROWS", rows), ("CELLS", cells)):
        monkeypatch.setattr(source_audit, name, value)
    found = source_audit.divergence(mixed_docs).collect()
    expected = list(brute_audit([(r.text, r.lang, r.source) for r in mixed_docs.collect()], 12))
    assert {row.part for row in found} == {"pair", "term"}
    assert sorted(map(tuple, found)) == sorted(expected)


def test_audit_without_common_terms_or_rows(mixed_docs):
    rare = mixed_docs.where("doc_id < 20 OR doc_id = 901")
    found = source_audit.divergence(rare).collect()
    assert found and all(row.part == "pair" and row.value == 0 for row in found)
    assert source_audit.divergence(rare.where("false")).count() == 0
