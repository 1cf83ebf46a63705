"""Small classifiers that one task can train on a bounded table of rows.

Spark ML trains one model at a time, over all executors.  Where many models are
needed at once, one for each product, month or fold, every task trains a whole
model instead, and these are the models.  Features are cut into at most `BINS`
bins, so that a tree finds its splits in one pass over the rows for each level.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

BINS = 16

#: Rows that pass through a network at once, so that the layers' outputs stay in the processor's cache.
BLOCK = 256

#: With more rows than this, boosting rounds its slopes, which lets `grow` add up half of the rows or fewer.
LARGE = 10_000


def bin_edges(x: np.ndarray) -> np.ndarray:
    """Upper edges of each feature's bins, from its quantiles; equal edges leave bins empty."""
    return np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T


def binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, i], side="left") for i, e in enumerate(edges)], axis=1).astype(np.uint8)


@dataclass
class Tree:
    """Node i has the children `left[i]` and `left[i] + 1`; leaves have no feature (-1)."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), np.int64)
        while True:
            inner = np.flatnonzero(self.feature[node] >= 0)
            if not len(inner):
                return node
            at = node[inner]
            node[inner] = self.left[at] + (bins[inner, self.feature[at]] > self.cut[at])


#: Given some rows (None: all), a function that adds up their statistics in each of `size` places.
Sums = Callable[[np.ndarray | None], Callable[[np.ndarray, int], np.ndarray]]


def class_counts(y: np.ndarray, classes: int) -> Sums:
    """Sums for `grow`: how many rows of each class lie in each place."""
    def of(rows: np.ndarray | None) -> Callable[[np.ndarray, int], np.ndarray]:
        own = y if rows is None else y[rows]
        return lambda places, size: np.bincount(places * classes + own, minlength=size * classes).reshape(size, classes)
    return of


def sums_of(*columns: np.ndarray) -> Sums:
    """Sums for `grow`: each column added up in each place."""
    def of(rows: np.ndarray | None) -> Callable[[np.ndarray, int], np.ndarray]:
        own = columns if rows is None else [c[rows] for c in columns]
        return lambda places, size: np.stack([np.bincount(places, c, size) for c in own], axis=-1)
    return of


def rounded(column: np.ndarray) -> np.ndarray:
    """Values of at most 1, changed by far less than a millionth, so that their sums are exact in any order."""
    fine = 2.0 ** (52 - len(column).bit_length())
    return np.rint(column * fine) / fine


def paired(bins: np.ndarray) -> np.ndarray:
    """The bins of two features in one byte, feature pairs as rows; an odd last feature has a neighbour of zeros."""
    even = np.pad(bins, ((0, 0), (0, bins.shape[1] % 2)))
    return np.ascontiguousarray((even[:, ::2] * BINS + even[:, 1::2]).T)


def histograms(pairs: np.ndarray, rows: np.ndarray | None, local: np.ndarray, nodes: int, sums: Sums) -> np.ndarray:
    """The sums of every node, feature and bin.

    `local` numbers the nodes of `rows` (None: all rows).  Two features are added up at
    once, by both bins, while that table is small beside the rows.
    """
    found, square, added = [], BINS * BINS, sums(rows)
    together = nodes * square <= max(len(local) // 4, square)
    at = local * (square if together else BINS)
    for pair in pairs:
        pair = pair if rows is None else pair[rows]
        if together:
            both = added(at + pair, nodes * square).reshape(nodes, BINS, BINS, -1)
            found += [both.sum(axis=2), both.sum(axis=1)]
        else:
            found += [added(at + code, nodes * BINS).reshape(nodes, BINS, -1) for code in (pair // BINS, pair % BINS)]
    return np.stack(found, axis=1)


def grow(bins: np.ndarray, sums: Sums, depth: int,
         score: Callable[[np.ndarray], np.ndarray], random: np.random.Generator | None = None,
         pairs: np.ndarray | None = None, exact: bool = True) -> tuple[Tree, np.ndarray]:
    """A tree over rows, level by level, and each row's leaf.

    `sums` adds up the rows' statistics by place.  If it does so without rounding errors (`exact`),
    only the smaller side of a split is added up; the other is what remains of the whole.  A split maximises the sum
    of `score` over both sides, where `score` maps summed statistics (last axis)
    to a number.  With `random`, every node chooses among a random third of the features.
    `pairs` are the `paired` bins, for callers that grow many trees over the same rows.
    """
    rows, width = bins.shape
    pairs = paired(bins) if pairs is None else pairs
    feature, cut, left, gain = [-1], [0], [0], [0.0]
    value = [sums(None)(np.zeros(rows, np.int64), 1)[0]]
    node, open_, whole = np.zeros(rows, np.int64), np.arange(rows), None
    for _ in range(depth):
        present = np.bincount(node[open_], minlength=len(feature)) > 0
        nodes, local = np.flatnonzero(present), (np.cumsum(present) - 1)[node[open_]]
        if not len(nodes):
            break
        if whole is None or not exact:
            found = histograms(pairs, None if len(open_) == rows else open_, local, len(nodes), sums)
        else:
            # Both sides of every split hold rows and follow each other.
            count = np.bincount(local)
            smaller = np.arange(0, len(nodes), 2) + (count[::2] > count[1::2])
            few = np.isin(np.arange(len(nodes)), smaller)[local]
            part = histograms(pairs, open_[few], local[few] // 2, len(smaller), sums)
            found = np.empty((len(nodes), *part.shape[1:]), part.dtype)
            found[smaller], found[smaller ^ 1] = part, whole - part
        offered = found[:, :width]
        if random is not None:
            order = random.random((len(nodes), width)).argsort(axis=1)
            drawn = np.nonzero(order < -(-width // 3))[1].reshape(len(nodes), -1)
            offered = offered[np.arange(len(nodes))[:, None], drawn]
        below = offered.cumsum(axis=2)
        total = below[:, :, -1:]
        gains = score(below[:, :, :-1]) + score(total - below[:, :, :-1]) - score(total)
        gains = gains.reshape(len(nodes), -1)
        best = gains.argmax(axis=1)
        most = gains[np.arange(len(nodes)), best]
        place_of, cut_of = best // (BINS - 1), best % (BINS - 1)
        feature_of = place_of if random is None else drawn[np.arange(len(nodes)), place_of]
        split = most > 1e-9
        for i in np.flatnonzero(split):
            at, f, c = nodes[i], place_of[i], cut_of[i]
            feature[at], cut[at], left[at], gain[at] = feature_of[i], c, len(feature), most[i]
            low = below[i, f, c]
            feature += [-1, -1]
            cut += [0, 0]
            left += [0, 0]
            gain += [0.0, 0.0]
            value += [low, total[i, f, 0] - low]
        whole = found[split]
        if not split.all():
            going = split[local]
            open_, local = open_[going], local[going]
        node[open_] = np.array(left)[nodes][local] + (bins[open_, feature_of[local]] > cut_of[local])
    tree = Tree(np.array(feature, np.int32), np.array(cut, np.uint8), np.array(left, np.int32), np.array(value), np.array(gain))
    return tree, node


def purity(counts: np.ndarray) -> np.ndarray:
    """Largest for rows of one class (Gini impurity, turned round)."""
    counts = counts.astype(float)
    total = counts.sum(axis=-1)
    return np.einsum("...c,...c->...", counts, counts) / np.where(total > 0, total, 1)


def newton(sums: np.ndarray) -> np.ndarray:
    """What a leaf gains by one Newton step on its gradient and curvature."""
    return sums[..., 0] ** 2 / (sums[..., 1] + 1e-6)


@dataclass
class Forest:
    """Trees on random rows and features; their leaves' class shares are averaged."""

    edges: np.ndarray
    trees: list[Tree]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, classes: int, trees: int = 100, depth: int = 10, seed: int = 42) -> Forest:
        random, edges = np.random.default_rng(seed), bin_edges(x)
        bins, grown = binned(x, edges), []
        for _ in range(trees):
            drawn = random.integers(0, len(x), len(x))
            tree, _ = grow(bins[drawn], class_counts(y[drawn], classes), depth, purity, random)
            tree.value = (tree.value / tree.value.sum(axis=1, keepdims=True)).astype(np.float32)
            grown.append(tree)
        return cls(edges, grown)

    def chances(self, x: np.ndarray) -> np.ndarray:
        bins = binned(x, self.edges)
        return sum(t.value[t.leaves(bins)].astype(float) for t in self.trees) / len(self.trees)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class Boosted:
    """Boosted trees for any number of classes: each round adds one tree a class to its score."""

    edges: np.ndarray
    start: np.ndarray
    rounds: list[list[Tree]]
    rate: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, classes: int, rounds: int = 150, depth: int = 5, rate: float = 0.1) -> Boosted:
        edges = bin_edges(x)
        bins, hot = binned(x, edges), np.eye(classes)[y]
        pairs = paired(bins)
        start = np.log((hot.sum(axis=0) + 0.5) / (len(x) + 0.5 * classes))
        model, scores = cls(edges, start, [], rate), np.tile(start, (len(x), 1))
        large = len(x) > LARGE
        for _ in range(rounds):
            chance, trees = softmax(scores), []
            for c in range(classes):
                p = chance[:, c]
                slopes = hot[:, c] - p, p * (1 - p)
                sums = sums_of(*map(rounded, slopes) if large else slopes)
                tree, leaf = grow(bins, sums, depth, newton, pairs=pairs, exact=large)
                # The factor belongs to classes that share one softmax.
                step = (classes - 1) / classes * tree.value[:, 0] / (tree.value[:, 1] + 1e-6)
                tree.value = np.clip(step, -10, 10).astype(np.float32)
                scores[:, c] += rate * tree.value[leaf]
                trees.append(tree)
            model.rounds.append(trees)
        return model

    def chances(self, x: np.ndarray) -> np.ndarray:
        bins, scores = binned(x, self.edges), np.tile(self.start, (len(x), 1))
        for trees in self.rounds:
            for c, tree in enumerate(trees):
                scores[:, c] += self.rate * tree.value[tree.leaves(bins)]
        return softmax(scores)

    def importance(self, features: int) -> np.ndarray:
        """Share of each feature in all gains."""
        found = np.zeros(features)
        for tree in (t for trees in self.rounds for t in trees):
            inner = tree.feature >= 0
            np.add.at(found, tree.feature[inner], tree.gain[inner])
        return found / found.sum() if found.sum() else found


@dataclass
class Perceptron:
    """A network of fully connected layers, trained by Adam on all rows at once."""

    layers: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, classes: int, hidden: tuple[int, ...] = (64, 32), iterations: int = 300) -> Perceptron:
        return cls.descend(lambda model, slopes: model.add_slopes(slopes, x, y, len(x)), (x.shape[1], *hidden, classes), iterations)

    @classmethod
    def descend(cls, add: Callable[[Perceptron, list[np.ndarray]], None], sizes: tuple[int, ...], iterations: int,
                rate: float = 0.01, decay: float = 1e-3, seed: int = 42) -> Perceptron:
        """A network with layers of these `sizes`; `add` adds the slopes of the mean loss of all rows to a list."""
        random = np.random.default_rng(seed)
        model = cls([(random.normal(0, (2 / a) ** 0.5, (a, b)), np.zeros(b)) for a, b in zip(sizes, sizes[1:])])
        flat = [p for layer in model.layers for p in layer]
        mean, square = [np.zeros_like(p) for p in flat], [np.zeros_like(p) for p in flat]
        for t in range(1, iterations + 1):
            slopes = [decay * p if p.ndim == 2 else np.zeros_like(p) for p in flat]
            add(model, slopes)
            for p, m, s, g in zip(flat, mean, square, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * m / (1 - 0.9**t) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)
        return model

    def add_slopes(self, slopes: list[np.ndarray], x: np.ndarray, y: np.ndarray, rows: int) -> None:
        """Add what `x` and `y` contribute to the slopes of the mean loss of `rows` rows."""
        classes = np.eye(len(self.layers[-1][1]))
        for start in range(0, len(x), BLOCK):
            part = slice(start, start + BLOCK)
            for total, g in zip(slopes, self.slopes(x[part], classes[y[part]])):
                total += g / rows

    def slopes(self, x: np.ndarray, hot: np.ndarray) -> list[np.ndarray]:
        """The loss's slope for the weights and biases of each layer, summed over rows."""
        seen, found = self.outputs(x), []
        error = softmax(seen[-1]) - hot
        for i in reversed(range(len(self.layers))):
            found = [seen[i].T @ error, error.sum(axis=0), *found]
            if i:
                error = error @ self.layers[i][0].T
                error *= seen[i] > 0
        return found

    def outputs(self, x: np.ndarray) -> list[np.ndarray]:
        out = [x]
        for i, (weights, bias) in enumerate(self.layers):
            x = x @ weights
            x += bias
            if i + 1 < len(self.layers):
                np.maximum(x, 0, out=x)
            out.append(x)
        return out

    def chances(self, x: np.ndarray) -> np.ndarray:
        return softmax(self.outputs(x)[-1])
