"""The piece vocabulary of a SentencePiece model, and unigram scores over a trie
of pre-tokens.

Spaces are written as `▁`, one of which also starts every text.  Pieces never
cross from a word into the space after it, so a text falls into pre-tokens: the
spaces before a word and the word.  The best segmentation of a text is that of
its pre-tokens, one after the other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import sentencepiece

SPACE = "▁"
PRETOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

#: Score below the rarest piece's for a character that no piece covers.
UNKNOWN_PENALTY = 10.0

#: Base of the polynomial hash that finds a piece for a run of characters.
BASE = np.uint64(0x9E3779B97F4A7C15)

#: Texts are handled in slices of about this many characters.
SLICE = 4_000_000


def default_model() -> str:
    """The 32k piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Pieces:
    """Pieces as text with their log probabilities; `byte_ids[b]` stands for byte b."""

    texts: list[str]
    scores: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file.

        Unigram models store log probabilities.  Models made by merging store
        the negative rank of each merge instead; ranked by it, pieces get the
        probabilities of Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        texts = [model.id_to_piece(i) for i in range(count)]
        usable = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(count)])
        scores = np.array([model.get_score(i) for i in range(count)])
        if (scores[usable] == np.round(scores[usable])).all():
            rank = np.empty(usable.sum())
            rank[np.argsort(-scores[usable], kind="stable")] = np.arange(1, len(rank) + 1)
            scores[usable] = -np.log(rank) - np.log((1 / rank).sum())
        byte_ids = np.full(256, model.unk_id(), np.int32)
        for i in np.flatnonzero([model.is_byte(i) for i in range(count)]):
            byte_ids[int(texts[i][3:5], 16)] = i
        return cls(texts, scores, usable, byte_ids)

    @cached_property
    def longest(self) -> int:
        return max(len(self.texts[i]) for i in np.flatnonzero(self.usable))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(t) for t in self.texts])

    @cached_property
    def unknown(self) -> float:
        return float(self.scores[self.usable].min() - UNKNOWN_PENALTY)

    @cached_property
    def ids(self) -> dict[str, int]:
        return {self.texts[i]: int(i) for i in np.flatnonzero(self.usable)}

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the pieces, their ids, and marks for a quick look."""
        ids = np.array(list(self.ids.values()))
        keys = np.array([hash_text(self.texts[i]) for i in ids], np.uint64)
        order = np.argsort(keys)
        marks = np.zeros(1 << 20, bool)
        marks[keys >> np.uint64(44)] = True
        return keys[order], ids[order], marks

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions among `keys` that are pieces, and the pieces' ids."""
        known, ids, marks = self.table
        maybe = np.flatnonzero(marks[keys >> np.uint64(44)])
        at = np.minimum(np.searchsorted(known, keys[maybe]), len(known) - 1)
        right = known[at] == keys[maybe]
        return maybe[right], ids[at[right]]


def hash_text(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(BASE) + ord(c) + 1) % (1 << 64)
    return value


def pretokens(text: str) -> list[str]:
    """The pre-tokens of a text; none if it is empty."""
    return PRETOKEN.findall(SPACE + text.replace(" ", SPACE)) if text else []


def slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about `SLICE` characters; a longer text is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


@dataclass
class Trie:
    """Forward unigram scores of sorted distinct pre-tokens.

    Row d of each array belongs to the prefixes of d characters.  A prefix that
    several pre-tokens share is computed once, in the place of the first; `row`
    leads there.  `best` is the best score of the prefix, `second` the
    next best, `tokens` and `piece` the number of tokens and the last piece of
    the best segmentation (-1: a single unknown character).
    """

    words: list[str]
    size: np.ndarray
    row: np.ndarray
    best: np.ndarray
    second: np.ndarray
    tokens: np.ndarray
    piece: np.ndarray

    def ends(self, values: np.ndarray) -> np.ndarray:
        """The value of each whole pre-token."""
        every = np.arange(len(self.size))
        return values[self.size, self.row[self.size, every]]


def forward(words: list[str], pieces: Pieces) -> Trie:
    """Insert sorted distinct pre-tokens of similar length in a trie and score every prefix once."""
    n, size = len(words), np.array([len(w) for w in words])
    width = int(size.max())
    codes = np.ascontiguousarray(np.array(words, f"<U{width}").view(np.uint32).reshape(n, width).T)
    differs = np.ones((width, n), bool)
    np.logical_or.accumulate(codes[:, 1:] != codes[:, :-1], axis=0, out=differs[:, 1:])
    differs &= np.arange(width)[:, None] < size
    row = np.zeros((width + 1, n), np.int32)
    np.maximum.accumulate(np.where(differs, np.arange(n, dtype=np.int32), 0), axis=1, out=row[1:])
    hashes = np.zeros((width + 1, n), np.uint64)
    for d in range(width):
        hashes[d + 1] = hashes[d] * BASE + codes[d] + np.uint64(1)
    powers = np.cumprod(np.full(pieces.longest, BASE, np.uint64))
    best, second = np.zeros((width + 1, n)), np.full((width + 1, n), -np.inf)
    tokens, piece = np.zeros((width + 1, n), np.int32), np.full((width + 1, n), -1, np.int32)
    for d in range(1, width + 1):
        new = np.flatnonzero(differs[d - 1])
        last, before, whole = codes[d - 1, new], row[d - 1, new], hashes[d, new]
        utf8 = 1 + (last > 0x7F) + (last > 0x7FF) + (last > 0xFFFF)
        top, count = best[d - 1, before] + pieces.unknown, tokens[d - 1, before] + utf8
        runner, chosen = second[d - 1, before] + pieces.unknown, np.full(len(new), -1, np.int32)
        for length in range(1, min(d, pieces.longest) + 1):
            start = d - length
            at, ids = pieces.find(whole - hashes[start, new] * powers[length - 1])
            if not len(at):
                continue
            before = row[start, new[at]]
            score, other = best[start, before] + pieces.scores[ids], second[start, before] + pieces.scores[ids]
            if length == 1:
                # The piece replaces the unknown character.
                top[at], runner[at], chosen[at], count[at] = score, other, ids, tokens[start, before] + 1
                continue
            better = score > top[at]
            runner[at] = np.maximum(np.maximum(runner[at], other), np.where(better, top[at], score))
            up = at[better]
            top[up], chosen[up], count[up] = score[better], ids[better], tokens[start, before[better]] + 1
        best[d, new], second[d, new], tokens[d, new], piece[d, new] = top, runner, count, chosen
    return Trie(words, size, row, best, second, tokens, piece)


def tries(words: set[str], pieces: Pieces) -> Iterator[Trie]:
    """Tries of distinct pre-tokens, by length class, so that a very long one
    does not widen the arrays of the others."""
    left, width = sorted(words), 16
    while left:
        group = [w for w in left if len(w) <= width]
        left = [w for w in left if len(w) > width]
        step = max(1, (1 << 20) // width)
        for start in range(0, len(group), step):
            yield forward(group[start : start + step], pieces)
        width *= 2
