import numpy as np

from sortfloor.llm.quality_model import HALF, STRIDE, QualityModel, document_quality


def test_gradients_match_differences():
    model = QualityModel.start(seed=4)
    text = "some words, and *** more ".encode() * 30
    loss = lambda: -np.log(model.score(text.decode()))
    found = model.gradients(text, 1)
    for name, at in (("filters", (3, 5)), ("bytes", (ord("s"), 2)), ("filter_bias", (5,)), ("dense_bias", (3,))):
        value, step = model.weights[name][at], 0.01
        model.weights[name][at] = value + step
        more = loss()
        model.weights[name][at] = value - step
        less = loss()
        model.weights[name][at] = value
        assert abs((more - less) / (2 * step) - found[name][at]) < 2e-3


def test_long_texts_are_read_to_their_end():
    model = QualityModel.start()
    text = b"plain words here " * 20_000
    whole = model.responses(model.windows(np.concatenate([np.frombuffer(text, np.uint8), np.full(STRIDE, 256)])))
    rows = len(whole) // HALF
    assert np.allclose(model.halves(text)[:rows - 1], whole[: (rows - 1) * HALF].reshape(rows - 1, HALF, -1).mean(axis=1), atol=1e-5)


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)
