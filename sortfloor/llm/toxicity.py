"""Toxic passages, tagged by a linear-chain conditional random field.

Each word is toxic or not.  The field scores a word by hashes of its whole, its
beginning and its end, and a pair of neighbouring words by their tags.  Forward-backward
sums give each word's chance of being toxic in its context.  Words with a
chance of at least one half form the reported passages, and the expected number
and share of toxic words give the score of the document.

Labels are known for whole documents only.  Words get theirs from them: in a toxic
document, a word is toxic if its form is clearly commoner in toxic documents
than in others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.llm.text import documents, excerpt, fold, labelled_sample, texts_function

#: Size of the table of word forms, and lengths in bytes of the beginnings that count.
TABLE = 1 << 18
BEGINNINGS = range(3, 9)
ENDING = 5

#: Labelled documents of each label that train the field, others that calibrate
#: the score, and characters that are read of a training document, from a random place on.
TRAINING_DOCUMENTS = 1000
CALIBRATION_DOCUMENTS = 6000
TRAINING_CHARACTERS = 20_000

#: A form marks toxic words if it is at least e times commoner in toxic documents
#: and a likelihood ratio test finds that too much for chance among 100,000 forms.
EVIDENCE = 20.0

SPANS = "array<struct<start:int,end:int,chance:double>>"

#: Which bytes belong to words: digits, letters and everything beyond ASCII.
IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))

#: Words are read in pieces of about this many bytes, which bounds memory.
PIECE = 1 << 20


def lower(text: str) -> str:
    """Lower case, character by character, so that offsets stay."""
    small = text.lower()
    return small if len(small) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


@cache
def powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base)]))


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in a piece of text, and its forms as rows of table places.

    Hashes of substrings are differences of one running sum.
    """
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    change = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = change[::2], change[1::2]
    # A piece may end with a long word; longer tables of powers are rare.
    size = PIECE << max(0, (len(data) // PIECE).bit_length())
    forward, back = powers(FACTOR, size), powers(INVERSE, size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * forward[: len(data)])])

    def place(a: np.ndarray, b: np.ndarray, kind: int) -> np.ndarray:
        mixed = ((sums[b] - sums[a]) * back[a] + np.uint64(kind)) * FACTOR
        return ((mixed ^ mixed >> np.uint64(29)) * FACTOR >> np.uint64(46)).astype(np.int32)

    # A word shorter than a beginning has only its whole form, in each such column.
    columns = [place(starts, ends, 0)]
    columns += [np.where(ends - starts >= n, place(starts, np.minimum(starts + n, ends), n), columns[0]) for n in BEGINNINGS]
    columns.append(np.where(ends - starts >= ENDING, place(np.maximum(ends - ENDING, starts), ends, 99), columns[0]))
    return starts, ends, np.stack(columns, axis=1)


@dataclass
class Batch:
    """Words of several texts: bytes where they start and end, their text, and what `take` made of their forms."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    taken: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, texts: list[str], take) -> Batch:
        coded = [lower(t).encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(c) + 1 for c in coded])])
        gaps, parts, at = np.flatnonzero(~IN_WORD[data]), [], 0
        while at < len(data):
            # Pieces end between words.
            i = np.searchsorted(gaps, at + PIECE)
            end = gaps[i] + 1 if i < len(gaps) else len(data)
            starts, ends, forms = words(data[at:end])
            parts.append((starts + at, ends + at, take(forms)))
            at = end
        starts, ends, taken = (np.concatenate(p) for p in zip(*parts))
        return cls(starts, ends, np.searchsorted(offsets, starts, side="right") - 1, taken, data, offsets)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word in characters of its text."""
        count = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        first = count[self.offsets[self.text]]
        return count[self.starts] - first, count[self.ends] - first


def chances(scores: np.ndarray, first: np.ndarray, start: float, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward sums over all texts of a batch in one chain.

    `scores` are the words' log-odds, `first` marks the first word of each
    text, `start` is the log-odds of a toxic first word, `moves[a, b]` scores tag
    b after tag a.  Returns each word's chance of being toxic, and the expected number of
    moves from a to b.

    A text's first word doesn't depend on the word before it, which separates the texts.  The
    chain is cut into about as many rows as a row has words; all rows advance together.
    """
    count = len(scores)
    if not count:
        return scores, np.zeros((2, 2))
    long = int(np.ceil(np.sqrt(count)))
    rows = -(-count // long)

    def table(values: np.ndarray, filler: float) -> np.ndarray:
        """Steps from top to bottom, one column for each row of the chain."""
        return np.ascontiguousarray(np.concatenate([values, np.full(rows * long - count, filler)]).reshape(rows, long).T)

    # Step t multiplies the state, a pair of sums by tag, with [[a, b], [c, d]].
    node, move = np.exp(np.clip(scores, -30, 30)), np.exp(np.clip(moves, -30, 30))
    begin = np.exp(np.clip(start, -30, 30))
    a, c = table(np.where(first, 1, move[0, 0]), 1), table(np.where(first, 1, move[1, 0]), 0)
    b, d = table(np.where(first, begin, move[0, 1]) * node, 0), table(np.where(first, begin, move[1, 1]) * node, 1)
    size = a + b + c + d
    a, b, c, d = a / size, b / size, c / size, d / size

    # What each row as a whole does to the state at its start.
    w, x, y, z = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for t in range(long):
        w, x, y, z = w * a[t] + x * c[t], w * b[t] + x * d[t], y * a[t] + z * c[t], y * b[t] + z * d[t]
        size = w + x + y + z
        w, x, y, z = w / size, x / size, y / size, z / size
    enter, leave, p, q = np.empty(rows), np.empty(rows), 0.5, 0.5
    for r in range(rows):
        enter[r] = q
        p, q = p * w[r] + q * y[r], p * x[r] + q * z[r]
        p, q = p / (p + q), q / (p + q)
    p, q = 0.5, 0.5
    for r in range(rows - 1, -1, -1):
        leave[r] = q
        p, q = w[r] * p + x[r] * q, y[r] * p + z[r] * q
        p, q = p / (p + q), q / (p + q)

    # The share of the second tag before and after each step.
    before, after = np.empty((long, rows)), np.empty((long, rows))
    for t in range(long):
        before[t] = enter
        p, q = (1 - enter) * a[t] + enter * c[t], (1 - enter) * b[t] + enter * d[t]
        enter = q / (p + q)
    for t in range(long - 1, -1, -1):
        after[t] = leave
        p, q = a[t] * (1 - leave) + b[t] * leave, c[t] * (1 - leave) + d[t] * leave
        leave = q / (p + q)
    a, b, c, d = a * (1 - before) * (1 - after), b * (1 - before) * after, c * before * (1 - after), d * before * after
    pairs = (np.stack([a, b, c, d]) / (a + b + c + d)).transpose(0, 2, 1).reshape(4, -1)[:, :count]
    return pairs[1] + pairs[3], pairs[:, ~first].sum(axis=1).reshape(2, 2)


@dataclass
class ToxicityModel:
    """Scores of word forms, of moves between tags and of the first tag, and the document's formula."""

    forms: np.ndarray
    moves: np.ndarray
    start: float
    formula: np.ndarray

    def tag(self, texts: list[str]) -> tuple[Batch, np.ndarray]:
        batch = Batch.read(texts, lambda forms: self.forms[forms].sum(axis=1))
        first = np.diff(batch.text, prepend=-1) != 0
        return batch, chances(batch.taken, first, self.start, self.moves)[0]

    def measures(self, texts: list[str]) -> np.ndarray:
        """Expected number and share of toxic words in each text, and a constant."""
        batch, chance = self.tag(texts)
        return measures(batch, chance, len(texts))

    def judge(self, texts: list[str]) -> list[tuple[float, list[dict]]]:
        """Score and toxic passages of each text."""
        batch, chance = self.tag(texts)
        scores = logistic(measures(batch, chance, len(texts)) @ self.formula)
        toxic = np.flatnonzero(chance >= 0.5)
        starts, ends = batch.characters()
        spans: list[list[dict]] = [[] for _ in texts]
        new = (np.diff(toxic, prepend=-2) != 1) | (np.diff(batch.text[toxic], prepend=-1) != 0)
        for run in np.split(toxic, np.flatnonzero(new)[1:]) if len(toxic) else []:
            spans[batch.text[run[0]]].append({"start": int(starts[run[0]]), "end": int(ends[run[-1]]), "chance": float(chance[run].mean())})
        return [(float(s), found) for s, found in zip(scores, spans)]


def measures(batch: Batch, chance: np.ndarray, texts: int) -> np.ndarray:
    toxic, number = np.bincount(batch.text, chance, texts), np.bincount(batch.text, minlength=texts)
    return np.stack([np.log1p(4 * toxic), np.log1p(400 * toxic / np.maximum(number, 1)), np.ones(texts)], axis=1)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_formula(found: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a light pull towards zero."""
    weights = np.zeros(found.shape[1])
    for _ in range(30):
        chance = logistic(found @ weights)
        slope = found.T @ (labels - chance) - 0.1 * weights
        bend = (found * (chance * (1 - chance))[:, None]).T @ found + 0.1 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -5, 5)
    return weights


def label_words(batch: Batch, labels: np.ndarray) -> np.ndarray:
    """Whether each word of the training texts counts as toxic."""
    holding, all_texts = [], []
    for label in (0, 1):
        mine = labels[batch.text] == label
        each = np.unique(batch.text[mine].astype(np.int64)[:, None] * TABLE + batch.taken[mine])
        holding.append(np.bincount(each % TABLE, minlength=TABLE))
        all_texts.append(max((labels == label).sum(), 1))
    (clean, toxic), share = holding, all_texts[1] / sum(all_texts)
    part = (toxic + 1e-9) / (toxic + clean + 2e-9)
    evidence = 2 * (toxic * np.log(part / share) + clean * np.log((1 - part) / (1 - share)))
    common = toxic / all_texts[1] > np.e * clean / all_texts[0]
    return (labels[batch.text] == 1) & (common & (evidence > EVIDENCE))[batch.taken].any(axis=1)


def train(texts: list[str], labels: list[int], epochs: int = 15, rate: float = 0.3) -> ToxicityModel:
    """Fit the field to the labelled words by gradient steps scaled for each weight."""
    model = ToxicityModel(np.zeros(TABLE), np.zeros((2, 2)), 0.0, np.zeros(3))
    if not texts:
        return model
    batch = Batch.read(texts, lambda forms: forms)
    tags = label_words(batch, np.array(labels)).astype(np.int64)
    first = np.diff(batch.text, prepend=-1) != 0
    follows = np.flatnonzero(~first)
    moved = np.bincount(2 * tags[follows - 1] + tags[follows], minlength=4).reshape(2, 2)
    # Toxic words are rare, which the field knows from the start.
    rare = np.log((tags.sum() + 1) / (len(tags) + 2))
    model.moves, model.start = np.array([[0, rare], [0, rare]]), rare
    squares = [np.full(TABLE, 1e-8), np.full((2, 2), 1e-8), 1e-8]
    places = batch.taken.ravel()
    for _ in range(epochs):
        chance, moves = chances(model.forms[batch.taken].sum(axis=1), first, model.start, model.moves)
        error = np.repeat(tags - chance, batch.taken.shape[1])
        slopes = [np.bincount(places, error, TABLE) - 0.01 * model.forms, moved - moves - 0.01 * model.moves, (tags - chance)[first].sum()]
        squares = [s + g * g for s, g in zip(squares, slopes)]
        model.forms, model.moves, model.start = (w + rate * g / np.sqrt(s) for w, g, s in zip((model.forms, model.moves, model.start), slopes, squares))
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCUMENTS, calibration: int = CALIBRATION_DOCUMENTS) -> ToxicityModel:
    """Train on labelled documents outside fold 2 of 4; labels other than 0 and 1 are ignored.

    Two thirds of them may train the field, about `per_label` of each
    label.  Of the rest, about `calibration` documents show how the expected
    toxic words of whole texts translate into a score; the executors tag
    them, and only three numbers each reach Spark's driver.  Without labelled
    documents every text scores 0.5.
    """
    key = F.xxhash64(F.lit("part"), "doc_id")
    known = labels.where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id"), 4) != 2)).select("doc_id", "toxic")
    sample = labelled_sample(known.where(F.pmod(key, F.lit(3)) != 0), "doc_id", "toxic", per_label)
    rows = docs.select("doc_id", excerpt("text", "doc_id", TRAINING_CHARACTERS).alias("text")).join(F.broadcast(sample), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"] or ""))
    model = train([r["text"] or "" for r in rows], [r["toxic"] for r in rows])
    others = known.where(F.pmod(key, F.lit(3)) == 0)
    parts = 1 << 30
    share = min(parts, parts * calibration // max(others.count(), 1))
    others = others.where(F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(parts)) < share)
    fixed = docs.sparkSession.sparkContext.broadcast(model)
    measure = texts_function(lambda texts: fixed.value.measures(texts).tolist(), "number double; share double; one double")
    found = docs.select("doc_id", "text").join(F.broadcast(others), "doc_id").select("toxic", measure("text").alias("m")).select("toxic", "m.*").collect()
    if found:
        table = np.array(sorted(tuple(r) for r in found))
        model.formula = fit_formula(table[:, 1:], table[:, 0])
    return model


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds `score` and `spans` to documents: the chance that the text is toxic, and its toxic passages.

    Spans have the places of their first character and behind their last one, and
    the mean chance of their words.  Null texts count as empty; these have
    no spans and the score of a text without toxic words.
    """
    fixed = docs.sparkSession.sparkContext.broadcast(model)
    judge = texts_function(lambda texts: fixed.value.judge(texts), f"score double; spans {SPANS}")
    kept = [c for c in docs.columns if c not in ("text", "score", "spans")]
    return docs.select(*kept, judge("text").alias("found")).select(*kept, "found.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 2 of 4.

    Repeated rows all count.  `predicted` is 1 from a score of 0.3 on, because a
    missed toxic text costs more than a second look at a clean one.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    model = fit_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    found = toxic_passages(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"), "spans")
