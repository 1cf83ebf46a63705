"""Whitening of vectors: uncorrelated components of variance one.

The centred vectors are never multiplied with each other.  Every task reduces
its rows to a triangular factor R by QR decompositions of one block after the other, and R
factors are merged in the same way, so that only a square matrix of the
vectors' length reaches Spark's driver.  There Householder reflections make R
bidiagonal, the dqds algorithm finds its singular values to high relative accuracy, and
twisted factorisations give the directions that belong to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EPS = np.finfo(float).eps

#: Components that are returned, and rows in a block of a QR decomposition.
COMPONENTS = 8
BLOCK = 4096

#: Whole numbers stay below this size, so that sums of them are exact.
LARGEST = 2**31


def fixed_point(vector: Column) -> Column:
    """Vectors of fractions as whole numbers, in steps of 1/1024.

    The result is null if the vector is null, empty, or has a component that is
    null, not finite or too large (two million).
    """
    good = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * 1024 < LARGEST - 100_000, F.lit(False)))
    return F.when(good & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * 1024) + 100_000))


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a and superdiagonal b of a matrix B = U'RV with orthogonal U and V; and V."""
    r, size = r.copy(), len(r)
    right = np.eye(size)
    for k in range(size - 1):
        v = mirror(r[k:, k])
        r[k:, k:] -= np.outer(v, 2 * (v @ r[k:, k:]))
        v = mirror(r[k, k + 1 :])
        r[k:, k + 1 :] -= np.outer(2 * (r[k:, k + 1 :] @ v), v)
        right[:, k + 1 :] -= np.outer(2 * (right[:, k + 1 :] @ v), v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), right


def mirror(x: np.ndarray) -> np.ndarray:
    """The unit vector v for which x - 2 v (v'x) has only a first component; 0 if x has."""
    v, length = x.astype(float), np.linalg.norm(x)
    if np.linalg.norm(x[1:]) == 0:
        return np.zeros(len(x))
    v[0] += np.copysign(length, x[0])
    return v / np.linalg.norm(v)


def shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step on the squares of a bidiagonal matrix; None if the shift is too large."""
    new_q, new_e, d = [], [], q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        total = d + e[i]
        ratio = q[i + 1] / total if total else 1.0
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift if total else q[i + 1] - shift
    return None if d < 0 else (new_q + [d], new_e)


def singular_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by dqds.

    Each step subtracts a shift below the smallest value left; all numbers stay
    positive, so even tiny values keep their digits.
    """
    found, waiting = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while waiting:
        q, e, base = waiting.pop()
        while len(q) > 1:
            small = [i for i in range(len(e)) if e[i] <= EPS * EPS * (base + q[i + 1])]
            if small:
                cut = small[-1] + 1
                waiting.append((q[:cut], e[: cut - 1], base))
                q, e = q[cut:], e[cut:]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            # The last row bounds the smallest value once its link is weak.
            last = max(q[-1] - (q[-1] * e[-1]) ** 0.5, 0.0)
            for shift in (last, last / 4, 0.0):
                step = shifted(q, e, shift)
                if step:
                    (q, e), base = step, base + shift
                    break
        found.append(base + q[0])
    return np.sort(found)[::-1]


def twisted(a: np.ndarray, b: np.ndarray, square: float, earlier: list[np.ndarray]) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for a squared singular value.

    B'B - square is factored from the top and from the bottom.  Where both meet with
    the smallest remainder, the factors give the vector without solving a
    system.  If values nearly coincide, the same place gives the same vector
    again; then the next best place serves, made orthogonal to `earlier` vectors.
    """
    size, q, e = len(a), a * a, b * b
    least = EPS * EPS * (square + q.max()) or 1.0
    nonzero = lambda x: x if abs(x) > least else least
    top, bottom = np.empty(size), np.empty(size)
    down, up = np.empty(size - 1), np.empty(size - 1)
    top[0] = -square
    for i in range(size - 1):
        pivot = nonzero(top[i] + q[i])
        down[i] = a[i] * b[i] / pivot
        top[i + 1] = e[i] * top[i] / pivot - square
    bottom[-1] = q[-1] - square
    for i in range(size - 2, -1, -1):
        pivot = nonzero(e[i] + bottom[i + 1])
        up[i] = a[i] * b[i] / pivot
        bottom[i] = q[i] * bottom[i + 1] / pivot - square
    best = None
    for twist in np.argsort(np.abs(top + bottom + square), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in earlier:
                z -= (other @ z) * other
        left = np.linalg.norm(z)
        if best is None or left > best[0]:
            best = left, z / max(left, least)
        if left > 0.01:
            break
    return best[1]


def directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest squared singular values of a matrix, and their right singular vectors as columns."""
    scale = np.abs(r).max() or 1.0
    a, b, right = bidiagonal(r / scale)
    squares, found = singular_squares(a, b)[:count], []
    for square in squares:
        found.append(twisted(a, b, square, found))
    return squares * scale * scale, right @ np.stack(found, axis=1)


def totals(vectors: DataFrame) -> tuple[int, np.ndarray] | None:
    """Number and exact component sums of the vectors of the commonest length; None without vectors."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list] = {}
        for batch in batches:
            for size, rows in batch["vector"].groupby(batch["vector"].map(len)):
                n, total = sums.get(size, (0, 0))
                sums[size] = [n + len(rows), total + np.stack(rows.to_list()).sum(axis=0)]
        yield pd.DataFrame([(size, n, total) for size, (n, total) in sums.items()], columns=["size", "n", "total"])

    parts = vectors.select("vector").mapInPandas(add, "size int, n long, total array<long>")
    sums = parts.select("size", "n", F.posexplode("total")).groupBy("size", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    best = sums.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("sums")).orderBy(F.desc("n"), F.desc("size")).first()
    return best and (best["n"], np.array([s["total"] for s in best["sums"]]))


def triangle(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """The R factor of all centred vectors: blocks in each task, then factors in groups of at most a few dozen."""
    size = len(centre)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, size))
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = np.stack(batch["vector"].iloc[at : at + BLOCK].to_list())
                r = np.linalg.qr(np.concatenate([r, rows - centre]), mode="r")
        if len(r):
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "r": [r.ravel()]})

    def merge(factors: pd.DataFrame) -> pd.DataFrame:
        r = np.zeros((0, size))
        for factor in factors["r"]:
            r = np.linalg.qr(np.concatenate([r, factor.reshape(-1, size)]), mode="r")
        return pd.DataFrame({"part": factors["part"].iloc[:1], "r": [r.ravel()]})

    factors = vectors.select("vector").mapInPandas(reduce, "part int, r array<double>")
    for groups in (1024, 32, 1):
        factors = factors.groupBy(F.col("part") % groups).applyInPandas(merge, "part int, r array<double>")
    r = np.array(factors.first()["r"]).reshape(-1, size)
    return np.concatenate([r, np.zeros((size - len(r), size))])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Adds whitened components to rows with a whole-number `vector` (see `fixed_point`).

    Rows keep their other columns and get `n`, the number of vectors; `deviation`, the sum of
    squares of n * vector minus the vectors' sum, null beyond the range of
    a long; `whitened` and `explained`, one entry for each component, by
    falling variance; and `identity_error`, by how much the covariance of `whitened`
    departs from the identity matrix.

    Rows whose vector is null or not of the commonest length (the longest, if
    several are) are left out.  Repeated rows all count.  A component without any
    variance can't be scaled: its `whitened` is null.
    """
    known = vectors.where("vector is not null")
    found = totals(known)
    result = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if not found:
        empty = known.sparkSession.createDataFrame([], result)
        return known.limit(0).join(empty, how="left")
    n, sums = found
    same = known.where(F.size("vector") == len(sums))
    centre = sums / n
    r = triangle(same, centre)
    squares, axes = directions(r, min(components, len(sums)))
    trace = float((r * r).sum())
    good = squares > len(sums) * EPS * squares[0]
    scale = np.where(good, 1 / np.sqrt(np.where(good, squares / n, 1)), np.nan)

    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.stack(batch.to_list()) if len(batch) else np.zeros((0, len(sums)), np.int64)
            far = n * rows - sums
            # Sums of squares wrap around at 2**64; the rounded sum tells which did.
            exact, rounded = (far * far).sum(axis=1), (far.astype(float) ** 2).sum(axis=1)
            whole = pd.Series(exact, dtype="Int64").mask((exact < 0) | (rounded > 1.5 * 2.0**63))
            yield pd.DataFrame({"deviation": whole, "whitened": list((rows - centre) @ axes * scale)})

    project_all = F.pandas_udf(project, "deviation long, whitened array<double>")
    white = same.withColumn("white", project_all("vector"))
    used = np.flatnonzero(good)
    pairs = [(i, j) for i in used for j in used if i <= j]
    item = lambda i: F.col("white.whitened")[int(i)]
    error = None
    if pairs:
        row = white.agg(*[F.covar_pop(item(i), item(j)).alias(f"c{i}_{j}") for i, j in pairs]).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))
    explained = F.array(*[F.lit(float(s / trace) if trace else None).cast("double") for s in squares])
    return white.select(
        *vectors.columns, F.lit(n).cast("long").alias("n"), "white.deviation",
        F.transform("white.whitened", lambda w: F.nanvl(w, F.lit(None).cast("double"))).alias("whitened"),
        explained.alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each embedding and component, numbered from 1."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    white = whiten(vectors)
    each = white.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
