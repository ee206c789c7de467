"""The jobs over whole folders, and the stages of the corpus pipeline, on made-up documents."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ingestwatch.llm import quality, toxicity


@pytest.fixture(scope="module")
def folder(spark, made_up_labels, tmp_path_factory) -> str:
    """Made-up documents with exact and near copies, a null, an empty and a very long text, and a repeated row."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs, labels = made_up_labels
    copies = docs.where("doc_id IN (1, 2, 3)").select((F.col("doc_id") + 1000).alias("doc_id"), F.concat("text", F.lit("  ")))
    odd = spark.createDataFrame([(2000, None), (2001, ""), (2002, " ".join(f"word{i % 90}" for i in range(30_000)))],
                                "doc_id long, text string")
    rows = docs.union(copies).union(odd).union(docs.where("doc_id = 7"))
    rows.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"),
                F.length("text").alias("n_chars")).write.parquet(f"{path}/documents.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("job,module", [(quality.document_quality, quality), (toxicity.document_toxicity, toxicity)])
def test_scores_of_a_folder(spark, folder, job, module):
    rows = job(spark, folder).collect()
    assert len(rows) == 207
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % module.SHARDS == module.HELD_OUT)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)


def test_pipeline_stages(spark, folder, tokenizers):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == columns
        assert kept.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
        docs = kept.checkpoint()
        left.append(docs.count())
    assert left == sorted(left, reverse=True)
    ids = [r.doc_id for r in docs.collect()]
    # Every fourth document is junk, every fifth abusive; of equal ones, the longer text stays.
    assert len(ids) == len(set(ids)) and not [i for i in ids if i < 1000 and (i % 4 == 0 or i % 5 == 0)]
    assert not {1, 2, 3} & set(ids) or not {1001, 1002, 1003} <= set(ids)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(ids)
    assert stage(spark, docs.where("false"), folder).count() == 0
