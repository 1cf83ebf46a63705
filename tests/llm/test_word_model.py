import math
from collections import Counter

import numpy as np
import pytest

from sortfloor.llm.word_model import Vocabulary, document_scores, score_texts, tokens, train, word_counts


@pytest.mark.parametrize("frequent", [400_000, 3, 0])
def test_frequency_score_matches_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(Vocabulary.gather.__func__, "__defaults__", (frequent,))
    texts = ["The cat sat", "the dog the", "a cat", "", None, "unseen words the THE"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = Counter(w for t in texts[:5] for w in tokens(t))
    total = sum(counts.values())
    for r in score_texts(docs, docs.where("doc_id < 5")).collect():
        words = tokens(texts[r["doc_id"]])
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)


def test_probabilities_add_up_to_one(spark):
    """All known words and one unseen word for each shared symbol, after each context."""
    texts = spark.createDataFrame([("b c d e f g h i j k b b c aa ab ac " * 3,)], "text string")
    counts = word_counts(texts)
    words = Vocabulary.gather(counts)
    table = train(np.ones((len(words.spread),) * 2), steps=20).table()
    assert np.allclose((10**table).sum(axis=1), 1)
    shared = np.flatnonzero(words.spread > 0)
    inside = np.zeros(len(words.spread))
    np.add.at(inside, words.symbols, words.counts + 1)
    assert np.allclose(inside[shared] + 1, 10 ** words.spread[shared])


def test_training_learns_what_follows():
    pairs = np.array([[0.0, 90, 10], [50, 0, 50], [80, 10, 10]])
    expected = pairs / pairs.sum(axis=1, keepdims=True)
    assert np.abs(10 ** train(pairs, steps=1500).table() - expected).max() < 0.05


def test_the_table_of_frequent_words_keeps_its_bound(spark):
    """Made-up counts: a thousand words that occur equally often, and often."""
    counts = spark.range(1000).selectExpr("id as word", "cast(id % 300 as int) as prefix", "100000L as n")
    for frequent in (0, 100, 5000):
        words = Vocabulary.gather(counts, frequent).words
        assert abs(len(words) - min(frequent, 1000)) <= frequent // 2


def test_frequent_words_have_contexts_of_their_own(spark, monkeypatch):
    """Made-up texts: xa and xb share a class, but different words follow them."""
    monkeypatch.setattr("sortfloor.llm.word_model.WORDS", 4)
    filler = "the of and to " * 400
    texts = [filler, "xaone cat " * 300 + "xatwo dog " * 300]
    docs = spark.createDataFrame(list(enumerate([*texts, "xaone cat", "xatwo cat"])), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs, docs.where("doc_id < 2")).collect()}
    assert scores[2] > scores[3] + 0.5


def test_model_beats_frequencies_on_held_out_texts(spark, sf001):
    base, score = document_scores(spark, sf001).where("held_out").selectExpr("sum(base_score)", "sum(score)").first()
    assert score > 0.97 * base
