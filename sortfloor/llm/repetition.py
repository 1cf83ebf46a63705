"""Periodic runs: passages that say the same words over and over.

A run is a stretch of words in which words `period` apart are identical, at
least three periods long, that no neighbouring word extends.  Runs are found
by internal pattern matching.  Words are numbered, and the suffixes of all texts of
a batch are sorted in rounds that double the compared length, so that equal stretches of 8,
16, 32, ... words have equal numbers.  A run holds a whole block of its
length class, and that block occurs again one period later.  The next
occurrence of a block is a range successor query to a wavelet tree over the
suffix array.  Occurrences that overlap by half follow each other in an
arithmetic progression, which is passed in one step.  Every distance found this way is a
candidate period, and is extended to both sides to see how far it holds.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortfloor.llm.text import WORD, texts_function

#: The shortest run in words, and the fewest periods in a run.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: Words in the smallest blocks; a run of `LEAST_WORDS` holds one and its copy.
SMALLEST = 8

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Stretches:
    """Numbers for all stretches of 1, 2, 4, ... words, and the suffix array.

    `codes` must begin and end with a number that occurs once.
    `names[k][i]` is the place in the suffix array where suffixes begin that
    share their first 2**k words with suffix i.
    """

    def __init__(self, codes: np.ndarray) -> None:
        size = len(codes)
        order = np.argsort(codes, kind="stable")
        first = np.flatnonzero(np.diff(codes[order], prepend=codes[order[0]] - 1))
        name = np.empty(size, np.int64)
        name[order] = np.repeat(first, np.diff(first, append=size))
        self.names, reach = [name], 1
        while True:
            # Only suffixes that share their name with others need sorting on.
            open_ = np.flatnonzero(np.bincount(name, minlength=size)[name] > 1)
            if not len(open_):
                break
            # The last number is unique, so no shared stretch reaches the end.
            keys = name[open_] * size + name[np.minimum(open_ + reach, size - 1)]
            order = np.argsort(keys, kind="stable")
            keys, open_ = keys[order], open_[order]
            at = np.arange(len(keys))
            new = np.diff(keys, prepend=-1) != 0
            group = np.diff(keys // size, prepend=-1) != 0
            offset = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
            name = name.copy()
            name[open_] = keys // size + offset
            self.names.append(name)
            reach *= 2
        self.suffixes = np.empty(size, np.int64)
        self.suffixes[name] = np.arange(size)

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from positions a and b on."""
        a, b, start = a.copy(), b.copy(), a
        for k in range(len(self.names) - 1, -1, -1):
            step = (self.names[k][a] == self.names[k][b]).astype(np.int64) << k
            a += step
            b += step
        return a - start

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal before positions a and b; expects a < b."""
        a, b, start = a.copy(), b.copy(), a
        for k in range(len(self.names) - 1, -1, -1):
            low, high = np.maximum(a - (1 << k), 0), np.maximum(b - (1 << k), 0)
            same = (a >= 1 << k) & (self.names[k][low] == self.names[k][high])
            step = same.astype(np.int64) << k
            a -= step
            b -= step
        return start - a


class WaveletTree:
    """Range successor queries over an array that holds each of 0..n-1 once."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        self.bits = range(max(1, int(self.size).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            zero = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The least entry above `value` in places low to high - 1, else n."""
        a, b, rank = low, high, np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            one = ((value + 1) >> bit & 1) == 1
            x, y = zeros[a], zeros[b]
            rank += np.where(one, y - x, 0)
            a, b = np.where(one, zeros[-1] + a - x, x), np.where(one, zeros[-1] + b - y, y)
        none = rank >= high - low
        a, b, rank, found = low, high, np.where(none, 0, rank), np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            x, y = zeros[a], zeros[b]
            one = rank >= y - x
            rank -= np.where(one, y - x, 0)
            found |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - x, x), np.where(one, zeros[-1] + b - y, y)
        return np.where(none, self.size, found)


def candidates(stretches: Stretches, tree: WaveletTree, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of 2**level words, and distances at which they may lie in a run."""
    block, name = 1 << level, stretches.names[level]
    starts = np.arange(0, len(name) - block, block)
    shared = np.bincount(name, minlength=len(name))
    starts = starts[shared[name[starts]] > 1]
    low, high = name[starts], name[starts] + shared[name[starts]]
    at, end, out = starts, np.full(len(starts), -1), []
    while len(starts):
        following = tree.successor(low, high, at)
        own, gap = at == starts, following - at
        out.append((starts, np.where(own, gap, at - starts)))
        # Occurrences at most half a block apart are a progression: the words
        # repeat with that period up to some end, and no further occurrence
        # needs a look until then.  Ends are one period of the run apart, too.
        p = np.flatnonzero(gap <= block // 2)
        if len(p):
            ends = following[p] + stretches.forward(at[p], following[p])
            unknown = end[p] < 0
            end[p] = np.where(unknown, starts[p] + gap[p] + stretches.forward(starts[p], starts[p] + gap[p]), end[p])
            out.append((starts[p], ends - end[p]))
            following[p] = tree.successor(low[p], high[p], ends - block)
        going = following < np.minimum(starts + 2 * block, tree.size)
        starts, low, high, at, end = starts[going], low[going], high[going], following[going], end[going]
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places, distances = (np.concatenate(x) for x in zip(*out))
    good = (distances > 0) & (distances < np.minimum(2 * block, tree.size - places))
    return places[good], distances[good]


def periodic_runs(codes: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in numbered words, by start and period."""
    stretches = Stretches(codes)
    found = [np.empty((0, 3), np.int64)]
    tree = None
    for level in range(SMALLEST.bit_length() - 1, len(stretches.names) - 1):
        tree = tree or WaveletTree(stretches.suffixes)
        places, periods = candidates(stretches, tree, level)
        starts = places - stretches.backward(places, places + periods)
        ends = places + periods + stretches.forward(places, places + periods)
        long = ends - starts >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
        found.append(np.stack([starts, ends, periods], axis=1)[long])
    rows = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period give the same stretch; the smallest comes first.
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[first]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def collapse(texts: list[str]) -> list[tuple[int, list[dict], str]]:
    """Word count, runs, and what is left if each run says its period once, for every text."""
    words = [re.findall(WORD, text) for text in texts]
    sizes = np.array([len(w) for w in words])
    every = np.array([w for text in words for w in text], object)
    numbers = pd.factorize(every)[0].astype(np.int64)
    # A number of its own stands before each text and after the last.
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    codes = np.full(first[-1] + 1, -1)
    codes[first] = len(numbers) + np.arange(len(first))
    codes[codes < 0] = numbers
    runs = periodic_runs(codes)
    change = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(codes) + 1) - np.bincount(runs[:, 1], minlength=len(codes) + 1)
    kept = np.cumsum(change) == 0
    text_of = np.searchsorted(first, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    out = []
    for i, spoken in enumerate(words):
        own = runs[bounds[i] : bounds[i + 1]]
        if len(own):
            stay = kept[first[i] + 1 : first[i + 1]]
            spoken = [word for word, k in zip(spoken, stay) if k]
        found = [{"start": int(s - first[i] - 1), "length": int(e - s), "period": int(p)} for s, e, p in own]
        out.append((int(sizes[i]), found, " ".join(spoken)))
    return out


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document's `text`, and the text without the repeats.

    Returns `doc_id`, `n_words`, `runs` by start and period (word numbers from
    0) and `collapsed`: the words joined by single spaces, without those that a run
    contains after its first period.  Null texts have no words.  Every row
    counts for itself, also if its doc_id is null or repeated.
    """
    found = texts_function(collapse, f"n_words long; runs {RUNS}; collapsed string")("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def passage_digests(docs: DataFrame) -> DataFrame:
    """One line for each document: its number of runs, the run with most periods, and checksums.

    Of runs with equally many periods the first one counts, then the one with the
    shorter period.  Documents without a run have nulls there.  `runs_sha256` is taken of the lines
    `start,length,period`, `collapsed_sha256` of the collapsed text.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = repeated_passages(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), lines.alias("lines"), "collapsed")
    return found.select(
        "doc_id", "n_runs", (-F.col("most.start")).alias("start"), "most.length", (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.encode("lines", "UTF-8"), 256).alias("runs_sha256"), F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
