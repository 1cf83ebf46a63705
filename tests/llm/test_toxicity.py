import itertools

import numpy as np

from sortfloor.llm.toxicity import Batch, chances, document_toxicity, lower, train


def test_chances_match_a_sum_over_all_taggings():
    random = np.random.default_rng(1)
    for _ in range(40):
        size = int(random.integers(1, 9))
        first = random.random(size) < 0.3
        first[0] = True
        scores, start, moves = random.normal(size=size) * 2, random.normal(), random.normal(size=(2, 2))
        total, toxic, pairs = 0, np.zeros(size), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=size):
            weight = np.exp(sum(scores[i] * t + (start * t if first[i] else moves[tags[i - 1], t]) for i, t in enumerate(tags)))
            total, toxic = total + weight, toxic + weight * np.array(tags)
            for i in np.flatnonzero(~first):
                pairs[tags[i - 1], tags[i]] += weight
        chance, moved = chances(scores, first, start, moves)
        assert np.allclose(chance, toxic / total) and np.allclose(moved, pairs / total)


def test_equal_words_have_equal_forms_wherever_they_stand():
    batch = Batch.read(["ÉTÉ x", "a b été " * 200_000], lambda forms: forms)
    words = batch.taken[(batch.ends - batch.starts) == 5]
    assert len(words) == 200_001 and (words == words[0]).all()
    assert len(lower("İstanbul")) == 8


def test_spans_are_places_in_the_text():
    # Made-up sentences; the word "zounds" stands for an insult.
    clean = [f"é the {a} went to the {b} \U0001d4b3" for a in ("cat", "dog", "fox", "hen") for b in ("mill", "barn", "hill", "pond")]
    toxic = [t.replace("went", "zounds zounds went") for t in clean]
    model = train(clean + toxic, [0] * len(clean) + [1] * len(toxic))
    text = "é\U0001d4b3 so the cat ZOUNDS, zounds ran"
    (_, spans), (_, none), (_, empty) = model.judge([text, clean[0], ""])
    assert [text[s["start"] : s["end"]] for s in spans] == ["ZOUNDS, zounds"] and none == [] and empty == []


def test_held_out_documents(spark, sf001):
    folder = f"{sf001}/../sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(toxic) >= 0.9 and np.mean(clean) <= 0.02
