"""Every corpus query over odd rows and over empty tables."""

import pytest

import corpus_pipeline
from sortfloor.llm import (
    language, neighbours, packing, private_data, quality_model, quality_rules, segmentation, simhash, token_counts, toxicity,
    word_model,
)

QUERIES = [
    language.document_languages, simhash.document_groups, private_data.document_private_data, quality_model.document_quality,
    segmentation.document_segmentations, token_counts.document_token_counts, word_model.document_scores, quality_rules.quality_verdicts,
    toxicity.document_toxicity,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_one_row_per_document(spark, odd_folder, empty_folder, query):
    rows = query(spark, odd_folder).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(15))
    texts = spark.read.parquet(f"{odd_folder}/documents.parquet").select("doc_id", "text").collect()
    by_id, result = {r["doc_id"]: r["text"] for r in texts}, {r["doc_id"]: r.asDict() for r in rows}
    # Null and empty texts, and equal texts, get equal results.
    for a, b in ((0, 1), (7, 8)):
        assert (by_id[a] or "") == (by_id[b] or "")
        skip = {"doc_id", "held_out"}
        assert {k: v for k, v in result[a].items() if k not in skip} == {k: v for k, v in result[b].items() if k not in skip}
    assert query(spark, empty_folder).count() == 0


def test_packing(spark, odd_folder, empty_folder):
    rows = packing.document_batches(spark, odd_folder).collect()
    assert {r["doc_id"] for r in rows} == set(range(15))
    assert sum(r["length"] for r in rows if r["doc_id"] == 10) == 30_001
    assert packing.document_batches(spark, empty_folder).count() == 0


def test_neighbours(spark, odd_folder, empty_folder):
    rows = [tuple(r) for r in neighbours.embedding_neighbours(spark, odd_folder).collect()]
    assert sorted(rows) == [(0, 1, 1, 1.0), (0, 2, 20, 0.5), (20, 1, 0, 0.5), (20, 2, 1, 0.5)]
    assert neighbours.embedding_neighbours(spark, empty_folder).count() == 0


def test_pipeline(spark, odd_folder, empty_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        # Rows without a key stay as long as their text passes.
        kept = stage(spark, docs, odd_folder)
        assert kept.columns == columns, name
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, odd_folder).collect()}
    assert 7 in kept and 8 not in kept and 0 not in kept
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
