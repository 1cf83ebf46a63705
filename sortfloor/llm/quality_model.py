"""A byte-level convolutional network that scores the quality of a text.

The bytes of the whole document pass under learned filters.  Responses are
averaged within chunks that overlap by half.  Over all chunks each filter keeps
its strongest response and its most silent one, which is the maximum of the
negated responses, and a small dense layer combines these maxima into one
probability.  A document is thus as bad as its worst chunk, however long it is.  Everything
is trained in numpy with Adam, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.llm.text import documents, excerpt, fold, labelled_sample, text_function

#: A filter sees `WIDTH` bytes at a time and moves on by `STRIDE`; half a
#: chunk holds `HALF` such steps.
WIDTH, STRIDE, HALF = 8, 4, 32
BYTE_SIZE, FILTERS, HIDDEN = 8, 32, 16

#: Long documents pass through the network in pieces of this many half chunks.
PIECE = 256

#: Labelled documents that training uses for each label, and the most
#: characters that it reads of one; a longer text is represented by an excerpt.
TRAINING_DOCUMENTS = 800
TRAINING_CHARACTERS = 50_000


@dataclass
class QualityModel:
    """`bytes` embeds each byte (row 256 is padding); filters and dense layers follow."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, seed: int = 1) -> QualityModel:
        random = np.random.default_rng(seed)
        shapes = {"bytes": (257, BYTE_SIZE), "filters": (WIDTH * BYTE_SIZE, FILTERS), "filter_bias": (FILTERS,),
                  "dense": (2 * FILTERS, HIDDEN), "dense_bias": (HIDDEN,), "last": (HIDDEN,), "last_bias": ()}
        scale = {"bytes": 0.5, "filters": (WIDTH * BYTE_SIZE) ** -0.5, "dense": FILTERS**-0.5, "last": HIDDEN**-0.5}
        return cls({k: np.asarray(random.normal(0, 1, s) * scale.get(k, 0), np.float32) for k, s in shapes.items()})

    def windows(self, padded: np.ndarray) -> np.ndarray:
        """The embedded bytes under each filter position, one row for each."""
        seen = self.weights["bytes"][padded]
        rows = (len(padded) - WIDTH) // STRIDE + 1
        strides = (STRIDE * BYTE_SIZE * 4, 4)
        return np.lib.stride_tricks.as_strided(seen, (rows, WIDTH * BYTE_SIZE), strides, writeable=False)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        return np.maximum(windows @ self.weights["filters"] + self.weights["filter_bias"], 0)

    def halves(self, text: bytes) -> np.ndarray:
        """Mean filter response in each half chunk of the text."""
        padded = pad(text)
        step = PIECE * HALF * STRIDE
        parts = [self.responses(self.windows(padded[at : at + step + WIDTH - STRIDE]))
                 for at in range(0, len(padded) - WIDTH + STRIDE, step)]
        return np.concatenate([p.reshape(-1, HALF, FILTERS).mean(axis=1) for p in parts])

    def top(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer and probability from the filters' maxima."""
        hidden = np.maximum(maxima @ self.weights["dense"] + self.weights["dense_bias"], 0)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.weights["last"] + self.weights["last_bias"], -30, 30)))

    def score(self, text: str) -> float:
        return float(self.top(chunks(self.halves(text.encode("utf-8", "surrogatepass"))).max(axis=0))[1])

    def gradients(self, text: bytes, label: int) -> dict[str, np.ndarray]:
        """Gradients of the log loss for one document."""
        w, padded = self.weights, pad(text)
        windows = self.windows(padded)
        responses = self.responses(windows)
        pooled = chunks(responses.reshape(-1, HALF, FILTERS).mean(axis=1))
        best = pooled.argmax(axis=0)
        maxima = pooled[best, np.arange(2 * FILTERS)]
        hidden, chance = self.top(maxima)
        error = np.float32(chance - label)
        to_hidden = error * w["last"] * (hidden > 0)
        to_maxima = w["dense"] @ to_hidden
        # Only the steps of each filter's strongest chunk pass a gradient on.
        several = len(responses) > HALF
        passed = np.zeros((len(responses) // HALF, FILTERS), np.float32)
        share = to_maxima / (HALF * (2 if several else 1))
        for at, sign in ((slice(FILTERS), 1), (slice(FILTERS, None), -1)):
            passed[best[at], np.arange(FILTERS)] += sign * share[at]
            if several:
                passed[best[at] + 1, np.arange(FILTERS)] += sign * share[at]
        steps = np.repeat(passed, HALF, axis=0) * (responses > 0)
        to_windows = (steps @ w["filters"].T).reshape(-1, WIDTH, BYTE_SIZE)
        places = np.arange(len(responses))[:, None] * STRIDE + np.arange(WIDTH)
        codes = padded[places].ravel()
        to_bytes = np.stack([np.bincount(codes, to_windows[:, :, i].ravel(), 257) for i in range(BYTE_SIZE)], axis=1)
        return {"bytes": to_bytes, "filters": windows.T @ steps, "filter_bias": steps.sum(axis=0),
                "dense": np.outer(maxima, to_hidden), "dense_bias": to_hidden, "last": error * hidden, "last_bias": error}


def pad(text: bytes) -> np.ndarray:
    """Byte codes, filled up with padding to whole half chunks of filter steps."""
    codes = np.frombuffer(text, np.uint8)
    halves = max(1, -(-len(codes) // (HALF * STRIDE)))
    out = np.full(halves * HALF * STRIDE + WIDTH - STRIDE, 256, np.int16)
    out[: len(codes)] = codes
    return out


def chunks(halves: np.ndarray) -> np.ndarray:
    """Responses of the overlapping chunks, each two neighbouring halves, and the same negated."""
    means = (halves[1:] + halves[:-1]) / 2 if len(halves) > 1 else halves
    return np.concatenate([means, -means], axis=1)


def train(texts: list[str], labels: list[int], steps: int = 500, rate: float = 0.004, batch: int = 16, seed: int = 1) -> QualityModel:
    """Fit the network with Adam; the step size shrinks to zero on the way."""
    model, random = QualityModel.start(seed), np.random.default_rng(seed)
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    epochs = -(-steps * batch // len(coded))
    order = np.concatenate([random.permutation(len(coded)) for _ in range(epochs)])[: steps * batch]
    for t, start in enumerate(range(0, len(order), batch), 1):
        rows = order[start : start + batch]
        found = [model.gradients(coded[i], labels[i]) for i in rows]
        step = rate * (1 - start / len(order)) * np.sqrt(1 - 0.999**t) / (1 - 0.9**t)
        for k in model.weights:
            g = sum(f[k] for f in found) / len(rows)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            model.weights[k] = (model.weights[k] - step * mean[k] / (np.sqrt(square[k]) + 1e-7)).astype(np.float32)
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on labelled documents outside fold 1 of 3.

    About `per_label` documents of each label are used, so the sample that
    reaches Spark's driver is bounded.  Labels other than 0 and 1 are ignored.
    Without labelled documents every text scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & (fold(F.col("doc_id"), 3) != 1)).select("doc_id", "quality")
    sample = labelled_sample(known, "doc_id", "quality", per_label)
    short = docs.select("doc_id", excerpt("text", "doc_id", TRAINING_CHARACTERS).alias("text"))
    rows = short.join(F.broadcast(sample), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["text"] or ""))
    if not rows:
        model = QualityModel.start()
        model.weights["last"] *= 0
        return model
    return train([r["text"] or "" for r in rows], [r["quality"] for r in rows])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, from its text alone.

    `held_out` marks documents whose labels training never saw.  Null and
    empty texts are scored as empty.
    """
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = spark.sparkContext.broadcast(fit_quality_model(docs, labels))
    score = text_function(lambda text: (model.value.score(text),), "score double")
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score("text").alias("s"))
    return scored.select("doc_id", "held_out", "s.score", F.when(F.col("s.score") >= 0.5, 1).otherwise(0).alias("predicted"))
