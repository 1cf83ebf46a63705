"""Encoding texts to their N best piece segmentations, and decoding.

Forward Viterbi scores over the piece lattice give the exact cost of finishing
a path from any position back to the start.  A backward A-star search that uses
them as its heuristic therefore takes complete paths off its queue in order of
score.

The lattice of a text is a chain of pre-token lattices, so the search runs
inside pre-tokens.  The N best segmentations of a text can only differ from
the best one in the N - 1 places where the runner-up costs least; those places
are searched and their alternatives combined.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortfloor.llm.pieces import SPACE, Pieces, Trie, default_model, pretokens, slices, tries
from sortfloor.llm.text import documents

#: Segmentations that are returned for each text.
BEST = 2


def best_paths(word: str, scores: list[float], pieces: Pieces, n: int) -> list[tuple[float, list[int]]]:
    """The `n` best segmentations of a pre-token, best first, as (score, ids).

    `scores[d]` is the forward score of the first d characters.  An unknown
    character becomes its UTF-8 bytes.
    """
    found, order, visits = [], 0, [0] * (len(word) + 1)
    waiting = [(-scores[len(word)], order, len(word), 0.0, ())]
    while waiting and len(found) < n:
        cost, _, end, behind, path = heapq.heappop(waiting)
        if not end:
            ids = []
            while path:
                ids += path[0]
                path = path[1]
            found.append((-cost, ids))
            continue
        # Of all paths from here on, only the n best can be among the n best of all.
        if visits[end] == n:
            continue
        visits[end] += 1
        for start in range(max(0, end - pieces.longest), end):
            piece = pieces.ids.get(word[start:end])
            if piece is not None:
                ids, score = [piece], float(pieces.scores[piece])
            elif start == end - 1:
                ids, score = pieces.byte_ids[list(word[start].encode("utf-8", "surrogatepass"))].tolist(), pieces.unknown
            else:
                continue
            order += 1
            heapq.heappush(waiting, (-(behind + score + scores[start]), order, start, behind + score, (ids, path)))
    return found


def best_ids(trie: Trie, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every pre-token's best segmentation, one after the other, and their numbers."""
    counts = trie.ends(trie.tokens)
    out = np.zeros((len(counts), int(counts.max())), np.int32)
    rows, at, place = np.arange(len(counts)), trie.size.copy(), counts - 1
    while len(rows):
        piece = trie.piece[at, trie.row[at, rows]]
        size = pieces.sizes[piece]
        for i in np.flatnonzero(piece < 0):
            ids = pieces.byte_ids[list(trie.words[rows[i]][at[i] - 1].encode("utf-8", "surrogatepass"))]
            out[rows[i], place[i] - len(ids) + 1 : place[i] + 1] = ids
            place[i] -= len(ids) - 1
        good = piece >= 0
        out[rows[good], place[good]] = piece[good]
        at, place = at - np.where(good, size, 1), place - 1
        left = at > 0
        rows, at, place = rows[left], at[left], place[left]
    return out[np.arange(out.shape[1]) < counts[:, None]], counts


class Encoder:
    """Encodes a run of texts; their distinct pre-tokens share one pass."""

    def __init__(self, texts: list[str], pieces: Pieces) -> None:
        self.pieces = pieces
        seen: defaultdict[str, int] = defaultdict()
        # A pre-token that is looked up for the first time gets the next number.
        seen.default_factory = seen.__len__
        split = [pretokens(text) for text in texts]
        self.split = [np.fromiter(map(seen.__getitem__, words), np.int32, len(words)) for words in split]
        del split
        number = np.empty(len(seen), np.int32)
        flat, counts, best, margins, self.forward = [], [], [], [], []
        done = 0
        for trie in tries(set(seen), pieces):
            ids, sizes = best_ids(trie, pieces)
            number[np.fromiter(map(seen.__getitem__, trie.words), np.int32, len(sizes))] = np.arange(done, done + len(sizes))
            done += len(sizes)
            flat.append(ids)
            counts.append(sizes)
            best.append(trie.ends(trie.best))
            margins.append(best[-1] - trie.ends(trie.second))
            self.forward.append(trie)
        self.flat, self.counts = (np.concatenate(x) if x else np.empty(0, np.int32) for x in (flat, counts))
        self.best, self.margins = (np.concatenate(x) if x else np.empty(0) for x in (best, margins))
        self.split = [number[words] for words in self.split]
        self.starts = np.concatenate([[0], np.cumsum(self.counts)]).astype(np.int64)
        self.firsts = np.cumsum([0] + [len(t.words) for t in self.forward])

    def alternatives(self, word: int, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of a numbered pre-token."""
        at = int(np.searchsorted(self.firsts, word, side="right")) - 1
        trie, i = self.forward[at], word - self.firsts[at]
        size = int(trie.size[i])
        scores = trie.best[np.arange(size + 1), trie.row[: size + 1, i]].tolist()
        return best_paths(trie.words[i], scores, self.pieces, n)

    def encode(self, numbers: np.ndarray, n: int) -> list[tuple[float, np.ndarray]]:
        """The n best segmentations of a text (fewer, if it has fewer), best first.

        `numbers` are its pre-tokens, an item of `split`."""
        if not len(numbers):
            return [(0.0, np.empty(0, np.int32))]
        counts = self.counts[numbers]
        ends = np.cumsum(counts)
        ids = self.flat[np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends + counts, counts)]
        score, margins = float(self.best[numbers].sum()), self.margins[numbers]
        close = np.argpartition(margins, n - 2)[: n - 1] if 1 < n <= len(numbers) else np.arange(len(numbers) * (n > 1))
        combined: list[tuple[float, list]] = [(0.0, [])]
        for place in sorted(close.tolist()):
            choices = self.alternatives(numbers[place], n)
            options = [(lost + choices[0][0] - s, changes + ([(place, new)] if k else []))
                       for lost, changes in combined for k, (s, new) in enumerate(choices)]
            combined = sorted(options, key=lambda o: o[0])[:n]
        out = []
        for lost, changes in combined:
            changed = ids
            for place, new in reversed(changes):
                changed = np.concatenate([changed[: ends[place] - counts[place]], np.array(new, np.int32), changed[ends[place] :]])
            out.append((score - lost, changed))
        return out


def lists(values: np.ndarray | pa.Array, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def lengths(rows: pa.ListArray) -> list[int]:
    """The number of values in each list; 0 for null."""
    return rows.value_lengths().fill_null(0).to_pylist()


def encode(texts: DataFrame, pieces: Pieces, text: str = "text", n: int = BEST) -> DataFrame:
    """Replaces the column `text` by `scores` and `segmentations`, the `n` best, best first.

    A null or empty text has one segmentation, without ids, of score 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pieces)
    others = [c for c in texts.columns if c != text]

    def encoded(rows: pa.RecordBatch, part: list[str]) -> pa.RecordBatch:
        encoder = Encoder(part, shared.value)
        found = [encoder.encode(words, n) for words in encoder.split]
        # The tries take more memory than their results.
        del encoder
        every = [ids for paths in found for _, ids in paths]
        sizes = [len(paths) for paths in found]
        return pa.RecordBatch.from_arrays(
            [*(rows.column(c) for c in others), lists(np.array([s for paths in found for s, _ in paths]), sizes),
             lists(lists(np.concatenate(every), [len(ids) for ids in every]), sizes)], names=[f.name for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices([t or "" for t in batch.column(text).to_pylist()]):
                yield encoded(batch.slice(start, len(part)), part)
                start += len(part)

    schema = T.StructType([texts.schema[c] for c in others])
    schema = schema.add("scores", T.ArrayType(T.DoubleType())).add("segmentations", T.ArrayType(T.ArrayType(T.IntegerType())))
    return texts.select(*others, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, pieces: Pieces, ids: str = "ids") -> DataFrame:
    """Replaces the column `ids`, arrays of piece ids, by the `text` they stand for.

    Where it holds several segmentations of each row, `text` is an array of their texts.
    """
    parts = [t.replace(SPACE, " ").encode() if ok else b"" for t, ok in zip(pieces.texts, pieces.usable)]
    for byte, piece in enumerate(pieces.byte_ids):
        parts[piece] = bytes([byte])
    sizes = np.array([len(part) for part in parts])
    table = np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes, sizes
    shared = encoded.sparkSession.sparkContext.broadcast(table)
    others = [c for c in encoded.columns if c != ids]

    def texts(rows: pa.ListArray) -> list[str]:
        data, starts, sizes = shared.value
        flat = rows.flatten().to_numpy()
        size = sizes[flat]
        ends = np.cumsum(size)
        found = data[np.arange(size.sum()) + np.repeat(starts[flat] - ends + size, size)].tobytes()
        edges = np.concatenate([[0], ends])[np.cumsum([0, *lengths(rows)])]
        # The first space belongs to the encoding.
        return [found[a + 1 : b].decode("utf-8", "replace") for a, b in zip(edges, edges[1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                column = rows.column(ids)
                found = pa.array(texts(column.flatten() if several else column), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in others), lists(found, lengths(column)) if several else found], names=[f.name for f in schema])

    several = isinstance(encoded.schema[ids].dataType.elementType, T.ArrayType)
    schema = T.StructType([encoded.schema[c] for c in others]).add("text", T.ArrayType(T.StringType()) if several else T.StringType())
    return encoded.select(*others, ids).mapInArrow(run, schema)


def document_segmentations(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The two best segmentations of every document.

    Token count, score and digest of the best one, score and digest of the
    runner-up (null if there is none), and for both whether decoding gives the
    text back.  Null texts count as empty.
    """
    pieces = Pieces.load(model or default_model())
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode(docs.select("doc_id", F.xxhash64("text").alias("origin"), "text"), pieces)
    best, other = F.col("segmentations")[0], F.get("segmentations", F.lit(1))
    found = encoded.select(
        "doc_id", "origin", F.size(best).cast("long").alias("n_tokens"), F.col("scores")[0].alias("score"), F.hash(best).alias("ids_hash"),
        F.get("scores", F.lit(1)).alias("next_score"), F.when(other.isNotNull(), F.hash(other)).alias("next_ids_hash"), F.col("segmentations").alias("ids"))
    decoded = decode(found, pieces)
    text, next_text = F.col("text")[0], F.get("text", F.lit(1))
    return decoded.select("doc_id", "n_tokens", "score", "ids_hash", "next_score", "next_ids_hash",
                          (F.xxhash64(text) == F.col("origin")).alias("round_trip"),
                          F.when(next_text.isNotNull(), F.xxhash64(next_text) == F.col("origin")).alias("next_round_trip"))
