import numpy as np

from sortfloor.llm.language import calibrate, document_languages, rejection_threshold, subword_counts, train

TEXTS = {
    "en": "the river went through the town and they walked with their children",
    "de": "der fluss ging durch die stadt und sie liefen mit ihren kindern über",
    "fr": "la rivière traversait la ville et ils marchaient avec leurs enfants",
}


def test_learns_and_predicts():
    words = {k: v.split() for k, v in TEXTS.items()}
    random = np.random.default_rng(5)
    rows = [(lang, " ".join(random.choice(words[lang], 8))) for lang in TEXTS for _ in range(40)]
    random.shuffle(rows)
    model = train(np.stack([subword_counts(t) for _, t in rows]), [str(lang) for lang, _ in rows])
    assert [model.predict(t)[0] for t in TEXTS.values()] == list(TEXTS)
    assert model.predict("123 ...") == ("und", 0.0, False)


def test_threshold_reaches_the_target_accuracy():
    class Model:
        temperature, threshold = 1.0, 0.0

    # Made-up scores: confident answers are right, half of the others wrong.
    scores = np.array([[9.0, 0]] * 100 + [[0.2, 0]] * 20)
    calibrate(Model, scores, np.array([0] * 100 + [0, 1] * 10))
    sure = 1 / (1 + np.exp(-9 / Model.temperature))
    assert 0.5 < Model.threshold <= sure


def test_wrong_labels_reject_few_documents():
    class Model:
        temperature, threshold = 1.0, 0.0

    # Made-up scores: all predictions are right, but some labels are wrong.
    scores = np.stack([np.linspace(9, 1, 320), np.zeros(320)], axis=1)
    for wrong in ([63, 127, 191, 255], [0, 1, 2, 3], range(0, 320, 4)):
        y = np.zeros(320, int)
        y[list(wrong)] = 1
        calibrate(Model, scores, y)
        sure = 1 / (1 + np.exp(-scores[:, 0] / Model.temperature))
        assert (sure < Model.threshold - 1e-9).mean() <= 0.1


def test_doubtful_documents_are_rejected():
    sure = np.array([0.5] * 20 + [0.9] * 400)
    assert rejection_threshold(sure, np.array([True, False] * 10 + [True] * 400)) == 0.9


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)
