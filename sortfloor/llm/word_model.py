"""Scoring texts with a log-bilinear word model and with word frequencies.

The model predicts each token from the one before it: the product of a context
vector and an output vector, plus a bias, is a token's score, and batched matrix products
normalise the scores.  It is trained by noise-contrastive estimation on the pair counts of
the whole training corpus, in two steps.

First, Spark's driver trains a core of a few hundred symbols: the most frequent words,
and classes of all other words with the same first two bytes.  Then every
word that the corpus holds often enough gets a context vector of its own.  With
the output vectors given, these no longer depend on each other, so Spark's tasks
fit them side by side, each starting from the vector of the word's class.  Their
number grows with the corpus.

A predicted word has the share of its symbol that its frequency gives it.  Every symbol leaves
room for one unseen word, so that the probabilities of all tokens add up to 1.

Word counts grow with the corpus, too.  Frequent words go to every executor as a
table of bounded size; the counts of all others reach their texts by a join.
Words are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.llm.pieces import slices
from sortfloor.llm.text import documents, fold
from sortfloor.session import checkpoint_dir

#: Words and prefixes that are symbols of their own.
WORDS, PREFIXES = 255, 256

#: Most words in the table that every executor holds, about (16 bytes each, and
#: 136 bytes more for a context vector).
FREQUENT = 400_000

#: Occurrences from which on a word has a context vector of its own.
ENOUGH = 200

#: Length of the vectors, noise samples for each token, and training steps.
SIZE, NOISE, STEPS = 32, 8, 400

#: Distinct pairs that a task holds before it hands them over.
PAIRS = 4_000_000

#: The end of a text.  No word has this form.
END = b"\n"

hash64 = partial(xxhash.xxh64_intdigest, seed=42)


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first two bytes of each word."""
    hashes = np.fromiter(map(hash64, words), np.uint64, len(words)).view(np.int64)
    return hashes, np.array([int.from_bytes(w[:2].ljust(2, b"\0"), "big") for w in words], np.int32)


def word_counts(texts: DataFrame) -> DataFrame:
    """`word` (a hash), `prefix` and `n` of every token of the column `text`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                seen: Counter = Counter()
                for text in part:
                    seen.update(tokens(text))
                hashes, prefixes = keys(list(seen))
                yield pd.DataFrame({"word": hashes, "prefix": prefixes, "n": list(seen.values())})

    counted = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "word long, prefix int, n long")
    return counted.groupBy("word", "prefix").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with counts and symbols; the symbol of each prefix; `spread`
    is the log10 of what a symbol's words share (0 for a word of its own).
    `contexts` has each word's context vector; the first ones belong to symbols."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    contexts: np.ndarray
    prefixes: np.ndarray
    spread: np.ndarray
    end: int

    @classmethod
    def gather(cls, counts: DataFrame, frequent: int = FREQUENT) -> Vocabulary:
        """Read the bounded parts of the counts: the frequent words and one row for each prefix."""
        # Levels of 1 % or so in frequency; within the last one a hash decides.
        counts = counts.withColumn("level", F.floor(64 * F.log2("n")).cast("int"))
        least, share, room = 1 << 30, 0, frequent
        for level, words in sorted(counts.groupBy("level").count().collect(), reverse=True):
            least, share = level, min(1 << 20, (room << 20) // words)
            room -= min(room, words)
            if share < 1 << 20:
                break
        inside = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share
        known = counts.where((F.col("level") > least) | ((F.col("level") == least) & inside))
        known = known.toPandas().sort_values(["n", "word"], ascending=[False, True])
        own = known.head(WORDS)
        mass = counts.groupBy("prefix").agg(F.sum("n").alias("n"), F.sum(F.col("n") + 1).alias("room")).toPandas().set_index("prefix")
        taken = own.groupby("prefix")["n"].agg(["sum", "size"]).reindex(mass.index, fill_value=0)
        mass["n"] -= taken["sum"]
        mass["room"] -= taken["sum"] + taken["size"]
        mass = mass.sort_index().sort_values("n", ascending=False, kind="stable")
        rest = len(own) + min(PREFIXES, len(mass))
        prefixes = np.full(1 << 16, rest, np.int16)
        prefixes[mass.index[:PREFIXES]] = np.arange(len(own), rest)
        room = np.ones(rest + 1)
        np.add.at(room, prefixes[mass.index], mass["room"].to_numpy())
        room[: len(own)] = 1
        symbols = np.concatenate([np.arange(len(own)), prefixes[known["prefix"].iloc[len(own) :]]]).astype(np.int16)
        often = np.arange(len(own), max(len(own), int((known["n"] >= ENOUGH).sum())))
        contexts = symbols.astype(np.int32)
        contexts[often] = len(room) + np.arange(len(often))
        order = np.argsort(known["word"].to_numpy())
        out = cls(known["word"].to_numpy()[order], known["n"].to_numpy()[order], symbols[order], contexts[order], prefixes, np.log10(room), 0)
        out.end = int(out.look_up([END])[2][0])
        return out

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, count (-1: not a frequent word), symbol and context of each word."""
        hashes, prefixes = keys(words)
        if not len(self.words):
            return hashes, np.full(len(words), -1), self.prefixes[prefixes], self.prefixes[prefixes].astype(np.int32)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[at] == hashes
        symbols, contexts = (np.where(found, own[at], self.prefixes[prefixes]) for own in (self.symbols, self.contexts))
        return hashes, np.where(found, self.counts[at], -1), symbols, contexts


@dataclass
class Run:
    """The tokens of several texts, one after the other; `starts` has each text's first.

    `before` and `context` are the symbol and the context of the token before."""

    starts: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    before: np.ndarray
    context: np.ndarray

    @classmethod
    def read(cls, texts: list[str], vocabulary: Vocabulary) -> Run:
        split = [tokens(text) for text in texts]
        distinct = list(set().union(*split))
        number = dict(zip(distinct, range(len(distinct))))
        sizes = np.array([len(words) for words in split])
        flat = np.fromiter((n for words in split for n in map(number.__getitem__, words)), np.int64, sizes.sum())
        hashes, counts, symbols, contexts = (x[flat] for x in vocabulary.look_up(distinct))
        starts = np.cumsum(sizes) - sizes
        before, context = np.roll(symbols, 1), np.roll(contexts, 1)
        before[starts] = context[starts] = vocabulary.end
        return cls(starts, hashes, counts, symbols, before, context)


def pair_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`n`: how often each `symbol` follows each `context`, whose own symbol is `before`."""
    shared, size = texts.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary.spread)

    def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, n = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(pairs, kind="stable")
        pairs, n = pairs[order], n[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pairs[first], np.add.reduceat(n, first)

    def rows(parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        pairs, n = added(parts)
        context, rest = np.divmod(pairs, size * size)
        return pd.DataFrame({"context": context, "before": rest // size, "symbol": rest % size, "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                run = Run.read(part, shared.value)
                parts.append(np.unique((run.context.astype(np.int64) * size + run.before) * size + run.symbols, return_counts=True))
                if sum(len(p) for p, _ in parts) > PAIRS:
                    parts = [added(parts)]
                    if len(parts[0][0]) > PAIRS // 2:
                        yield rows(parts)
                        parts = []
        if parts:
            yield rows(parts)

    found = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "context int, before int, symbol int, n long")
    return found.groupBy("context", "before", "symbol").agg(F.sum("n").alias("n"))


def core_pairs(pairs: DataFrame, size: int) -> np.ndarray:
    """The pair counts of symbols, as a square table."""
    found = pairs.groupBy("before", "symbol").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros((size, size))
    out[found["before"], found["symbol"]] = found["n"]
    return out


@dataclass
class Model:
    """A row of `context` for each context and of `output` for each symbol; `total` has the
    natural logarithm of what the scores after a context add up to."""

    context: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, context: np.ndarray, output: np.ndarray, bias: np.ndarray) -> Model:
        totals = [np.log(np.exp((context[i : i + 4096] @ output.T + bias).astype(np.float64)).sum(axis=1)) for i in range(0, len(context), 4096)]
        return cls(context, output, bias, np.concatenate(totals))

    def log10(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Log10 probability of each symbol after its context."""
        scores = np.einsum("ij,ij->i", self.context[contexts], self.output[symbols]) + self.bias[symbols]
        return (scores - self.total[contexts]) / np.log(10)

    def table(self) -> np.ndarray:
        return ((self.context @ self.output.T + self.bias) - self.total[:, None]) / np.log(10)


def climb(weights: list[np.ndarray], slopes: Callable[[list[np.ndarray]], tuple[np.ndarray, ...]], steps: int) -> list[np.ndarray]:
    """Adam on the first of `weights`, as many as `slopes` has gradients for."""
    weights, mean, square = list(weights), [0.0] * len(weights), [0.0] * len(weights)
    for step in range(1, steps + 1):
        for i, gradient in enumerate(slopes(weights)):
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            square[i] = 0.99 * square[i] + 0.01 * gradient**2
            scale = 0.05 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights[i] = weights[i] - scale * mean[i] / (np.sqrt(square[i]) + 1e-9)
    return weights


def errors(weights: list[np.ndarray], data: np.ndarray, unigram: np.ndarray, noise: int) -> np.ndarray:
    """How far the scores should fall: noise-contrastive estimation tells tokens of the corpus
    from `noise` times as many drawn by their frequency.  As pair counts are known, this is
    the expected gradient over all pairs instead of a draw."""
    context, output, bias = weights
    real = 1 / (1 + noise * unigram * np.exp(-np.clip(context @ output.T + bias, -30, 30)))
    return noise * data.sum(axis=1, keepdims=True) * unigram * real - data * (1 - real)


def train(pairs: np.ndarray, size: int = SIZE, noise: int = NOISE, steps: int = STEPS, seed: int = 1) -> Model:
    """The core model, from how often each symbol (column) follows each other one (row)."""
    n, random = len(pairs), np.random.default_rng(seed)
    smooth = pairs.sum(axis=0) + 0.5
    unigram = (smooth / smooth.sum()).astype(np.float32)
    data = (pairs / max(pairs.sum(), 1)).astype(np.float32)

    def slopes(weights: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        error = errors(weights, data, unigram, noise)
        return error @ weights[1], error.T @ weights[0], error.sum(axis=0)

    start = [random.normal(0, 0.1, (n, size)).astype(np.float32), random.normal(0, 0.1, (n, size)).astype(np.float32), np.log(unigram)]
    return Model.of(*climb(start, slopes, steps))


def with_own_contexts(core: Model, pairs: DataFrame, symbols: int, noise: int = NOISE, steps: int = 40) -> Model:
    """The model with a context vector for every frequent word, fitted by Spark's tasks.

    A word that was seen little stays close to the vector of its class.
    """
    followed = pairs.groupBy("symbol").agg(F.sum("n").alias("n")).toPandas()
    unigram = np.full(len(core.bias), 0.5)
    unigram[followed["symbol"]] += followed["n"]
    unigram = (unigram / unigram.sum()).astype(np.float32)
    shared = pairs.sparkSession.sparkContext.broadcast((core, unigram))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        core, unigram = shared.value
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.iloc[at : at + 2048]
                data = np.zeros((len(part), len(unigram)), np.float32)
                for row, found in zip(data, part["found"]):
                    row[[f["symbol"] for f in found]] = [f["n"] for f in found]
                seen = data.sum(axis=1, keepdims=True)
                data /= seen
                start = core.context[part["before"]]
                pull = 20 / seen

                def slopes(weights: list[np.ndarray]) -> tuple[np.ndarray, ...]:
                    return (errors(weights, data, unigram, noise) @ weights[1] + pull * (weights[0] - start),)

                own = climb([start, core.output, core.bias], slopes, steps)[0]
                yield pd.DataFrame({"context": part["context"], "vector": list(own)})

    rows = pairs.where(F.col("context") >= symbols).groupBy("context", "before").agg(F.collect_list(F.struct("symbol", "n")).alias("found"))
    own = rows.mapInPandas(fit, "context int, vector array<float>").toPandas().sort_values("context")
    if own.empty:
        return core
    context = np.zeros((own["context"].max() + 1, core.context.shape[1]), np.float32)
    context[:symbols] = core.context
    context[own["context"]] = np.stack(own["vector"].to_list())
    return Model.of(context, core.output, core.bias)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """`doc_id`, token counts, frequency score and model score of every document.

    `base_score` adds up log10((c + 1) / (N + V + 1)) over a text's tokens: c is
    the token's count in `training`, N the count of all its tokens and V of its
    distinct ones.  `score` is the model's log10 probability.  Null texts count
    as empty and consist of the end token.
    """
    checkpoint_dir(docs.sparkSession)
    counts = word_counts(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary.gather(counts)
    pairs, symbols = pair_counts(training, vocabulary).checkpoint(), len(vocabulary.spread)
    model = with_own_contexts(train(core_pairs(pairs, symbols)), pairs, symbols)
    # A frequent word that nothing follows in the training texts is scored by its class.
    vocabulary.contexts = np.where(vocabulary.contexts < len(model.context), vocabulary.contexts, vocabulary.symbols).astype(np.int32)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, model = shared.value
        for batch in batches:
            done = 0
            for part in slices(batch["text"].tolist()):
                run = Run.read(part, vocabulary)
                known = run.counts >= 0
                add = lambda values: np.add.reduceat(values, run.starts)
                frequency = np.log10(np.maximum(run.counts, 0) + 1.0)
                shares = model.log10(run.context, run.symbols) - vocabulary.spread[run.symbols]
                # A word with a symbol of its own has all of it.
                shares += np.where(vocabulary.spread[run.symbols] > 0, frequency, 0)
                rows = batch.iloc[done : done + len(part)]
                done += len(part)
                rare = np.split(run.hashes[~known], np.cumsum(add((~known).astype(np.int64)))[:-1])
                yield pd.DataFrame({
                    "row": rows["row"], "doc_id": rows["doc_id"], "n_tokens": np.diff([*run.starts, len(run.symbols)]),
                    "n_known": add(known.astype(np.int64)), "frequency": add(frequency), "score": add(shares), "rare": rare})

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = "row long, doc_id long, n_tokens long, n_known long, frequency double, score double, rare array<long>"
    scored = texts.mapInPandas(score, schema).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log"))
    log = F.coalesce("log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequency") + log - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("score") + log).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by word frequencies and by the model.

    Both learn from six of seven folds of the documents; `held_out` marks the
    others.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    held = fold(F.col("doc_id"), 7) == 2
    return score_texts(docs, docs.where(~held)).select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
