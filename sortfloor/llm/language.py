"""Language identification with averaged subword embeddings.

A text's letters are cut into overlapping pieces of two to four characters,
every piece is hashed to a learned embedding, and the average embedding feeds
a linear softmax.  Embeddings and softmax are trained together by stochastic
gradient descent on a bounded sample of labelled documents.  A larger sample
that training does not see calibrates the model: a temperature makes its
probabilities honest, and the rejection threshold is the lowest one at which
the accepted documents reach the asked accuracy.  Some labels are wrong, and
the model rightly contradicts them with confidence; so the threshold only rises
where many of the rejected documents are wrong, and never past a fixed share of
the right ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.llm.text import documents, fold, labelled_sample, text_function

#: Hash buckets of the subwords, and the length of their embeddings.
BUCKETS = 1 << 14
SIZE = 16

#: Labelled documents that training uses, for each language.
TRAINING_DOCUMENTS = 400

#: Labelled documents that calibrate the model, for each language.
CALIBRATION_DOCUMENTS = 2000

#: Accuracy that accepted documents should reach on the calibration sample.
TARGET_ACCURACY = 0.99

#: Rightly predicted documents that may be rejected for each wrong one, and
#: the largest share of them that may be rejected at all.
RIGHT_FOR_WRONG = 4
MAX_REJECTED = 0.1

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def subword_counts(text: str) -> np.ndarray | None:
    """How often each bucket's subwords occur; None if the text has no letter."""
    letters = NOT_LETTERS.sub(" ", text.lower()).strip()
    # Fractions and the like are neither digits nor letters.
    if not any(map(str.isalpha, letters)):
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    key = codes
    for more in range(1, 4):
        key = key[:-1] * np.uint32(0x01000193) ^ codes[more:]
        if len(key):
            counts += np.bincount((key * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=BUCKETS)
    return counts.astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Subword embeddings, softmax weights, temperature and rejection threshold."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        average = counts @ self.embeddings / counts.sum(axis=1, keepdims=True)
        return average @ self.weights + self.bias

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its probability, and whether it is accepted."""
        counts = subword_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, False
        chances = softmax(self.scores(counts[None]).astype(np.float64) / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.threshold)


def train(counts: np.ndarray, labels: list[str], epochs: int = 8, rate: float = 2.0, batch: int = 16, seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax by SGD."""
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels], dtype=np.int64)
    random = np.random.default_rng(seed)
    model = LanguageModel(
        languages, random.normal(0, 0.3, (BUCKETS, SIZE)).astype(np.float32),
        np.zeros((SIZE, len(languages)), np.float32), np.zeros(len(languages), np.float32),
    )
    for epoch in range(epochs if languages else 0):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // batch)):
            x = counts[rows] / counts[rows].sum(axis=1, keepdims=True)
            hidden = x @ model.embeddings
            error = softmax(hidden @ model.weights + model.bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ model.weights.T
            model.weights -= step * hidden.T @ error
            model.bias -= step * error.sum(axis=0)
            used = np.flatnonzero(x.any(axis=0))
            # Each of thousands of subwords has a small share of the average,
            # so embeddings take a larger step than the softmax.
            model.embeddings[used] -= 50 * step * (x[:, used].T @ back)
    return model


def calibrate(model: LanguageModel, scores: np.ndarray, y: np.ndarray) -> None:
    """Set the temperature with the least log loss, then the rejection threshold."""
    rows = np.arange(len(y))
    loss = {t: -np.log(softmax(scores / t)[rows, y] + 1e-12).mean() for t in np.geomspace(0.25, 8, 31)}
    model.temperature = float(min(loss, key=loss.get))
    chances = softmax(scores / model.temperature)
    order = np.argsort(chances.max(axis=1), kind="stable")
    sure = chances.max(axis=1)[order]
    model.threshold = rejection_threshold(sure, (chances.argmax(axis=1) == y)[order])


def rejection_threshold(sure: np.ndarray, right: np.ndarray) -> float:
    """The least probability to accept, from ascending probabilities and whether each prediction is right.

    It is the lowest one that reaches the target accuracy, or a lower one from
    which on rejecting more would cost too many right predictions.
    """
    # Rejecting the first k predictions is possible where the probability changes.
    cuts = np.flatnonzero(np.diff(sure, prepend=-1.0))
    lost = np.concatenate([[0], np.cumsum(right)])[cuts]
    accuracy = (right.sum() - lost) / (len(right) - cuts)
    gain = np.where(lost <= MAX_REJECTED * right.sum(), RIGHT_FOR_WRONG * (cuts - lost) - lost, -np.inf)
    best = int(gain.argmax())
    enough = np.flatnonzero(accuracy[:best] >= TARGET_ACCURACY)
    cut = cuts[enough[0] if len(enough) else best]
    return float(sure[cut]) if cut else 0.0


def training_counts(sample: DataFrame) -> tuple[np.ndarray, list[str]]:
    """Subword counts of the sampled `text`s and their `lang`s, in a fixed order."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = [subword_counts(text or "") for text in rows["text"]]
            yield pd.DataFrame(
                [(k, lang, np.flatnonzero(c).astype(np.uint16).tobytes(), c[c > 0].tobytes())
                 for k, lang, c in zip(rows["doc_id"], rows["lang"], counts) if c is not None],
                columns=["doc_id", "lang", "buckets", "counts"],
            )

    rows = sample.select("doc_id", "lang", "text").mapInPandas(count, "doc_id long, lang string, buckets binary, counts binary").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["lang"], bytes(r["buckets"])))
    counts = np.zeros((len(rows), BUCKETS), np.float32)
    for i, r in enumerate(rows):
        counts[i, np.frombuffer(r["buckets"], np.uint16)] = np.frombuffer(r["counts"], np.float32)
    return counts, [r["lang"] for r in rows]


def calibration_scores(sample: DataFrame, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The model's scores of the sampled `text`s, and the numbers of their `lang`s."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for rows in batches:
            counts = [subword_counts(text or "") for text in rows["text"]]
            yield pd.DataFrame(
                [(model.languages.index(lang), model.scores(c[None])[0].astype(np.float32).tobytes())
                 for lang, c in zip(rows["lang"], counts) if c is not None], columns=["y", "scores"])

    known = sample.where(F.col("lang").isin(model.languages)).select("lang", "text")
    rows = known.mapInPandas(score, "y int, scores binary").collect()
    scores = np.frombuffer(b"".join(r["scores"] for r in rows), np.float32).reshape(len(rows), len(model.languages))
    return scores.astype(np.float64), np.array([r["y"] for r in rows], np.int64)


def fit_language_model(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS, calibration: int = CALIBRATION_DOCUMENTS) -> LanguageModel:
    """Train and calibrate on the labelled documents outside fold 1 of 3.

    Training uses at most about `per_language` of each language, and
    calibration `calibration` others.  Without any, the model knows no language.
    """
    labelled = docs.select("doc_id", "lang", "text").where(fold(F.col("doc_id"), 3) != 1)
    held = fold(F.col("doc_id"), 5) == 4
    model = train(*training_counts(labelled_sample(labelled.where(~held), "doc_id", "lang", per_language)))
    if model.languages:
        scores, y = calibration_scores(labelled_sample(labelled.where(held), "doc_id", "lang", calibration), model)
        if len(y):
            calibrate(model, scores, y)
    return model


def predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of `docs` and a struct `__language` of lang_pred, score and accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    predict = text_function(lambda text: shared.value.predict(text), "lang_pred string, score double, accepted boolean")
    return docs.select("*", predict("text").alias("__language"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text alone.

    `held_out` marks documents that training never saw.  Texts that are null
    or have no letter get `und`, score 0, and are not accepted.
    """
    docs = documents(spark, folder)
    found = predictions(docs.select("doc_id", "text"), fit_language_model(docs))
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "__language.*")


def keep_identified_documents(docs: DataFrame) -> DataFrame:
    """The documents whose language the model accepts; columns as before."""
    return predictions(docs, fit_language_model(docs)).where("__language.accepted").drop("__language")
