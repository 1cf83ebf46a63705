"""Nearest neighbours of vectors by inner product, through random projections.

Vectors get one more component that makes them all equally long, which turns
the largest inner product into the smallest distance.  Gaussian (2-stable)
projections to a few dimensions keep distances up to a chi-square factor.  A
kd-tree indexes the projected vectors; a search verifies the original vectors
of its leaves in order of projected distance and stops once a chi-square test
says that a nearer vector is unlikely to be left.

Candidates and queries are dealt out in blocks; every pair of blocks is one
task's work, and the nearest of each block are merged by query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
PROJECTED = 8
LEAF = 256

#: Chance that the stopping test leaves room for a nearer vector.
MISS = 0.05

#: Vectors in a block of candidates and of queries.  Every block of one side is
#: copied for each block of the other, so small blocks cost shuffles.
CANDIDATES = 50_000
QUERIES = 10_000

RESULT = "query_id long, vec_id long, score double"


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each kd-tree leaf: halve at the median of the widest dimension."""
    waiting, out = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF:
            out.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        order = np.argpartition(points[rows, widest], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return out


def chi_square(x: float, freedom: int = PROJECTED) -> float:
    """Distribution function of the chi-square distribution for even `freedom`."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2)) if half < 700 else 1.0


class Index:
    """A kd-tree over the projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 1) -> None:
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = squares.max()
        extra = np.sqrt(np.maximum(self.longest - squares, 0))
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, PROJECTED))
        points = vectors @ self.directions[:-1] + extra[:, None] * self.directions[-1]
        self.leaves = leaves(points)
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])
        self.ids = [ids[rows] for rows in self.leaves]
        self.vectors = [vectors[rows] for rows in self.leaves]

    def nearest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k nearest found, without the query's own id."""
        point = query @ self.directions[:-1]
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        reach = np.einsum("ij,ij->i", gaps, gaps)
        square = self.longest + query @ query
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(reach, kind="stable"):
            if len(scores) == k:
                distance = max(square - 2 * scores[-1], 1e-12)
                if chi_square(reach[leaf] / distance) >= 1 - MISS:
                    break
            # einsum adds in the same order for every row, so equal vectors tie exactly.
            found = np.einsum("ij,j->i", self.vectors[leaf], query)
            good = self.ids[leaf] != own
            if len(scores) == k:
                good &= found >= scores[-1]
            if good.any():
                ids, scores = np.concatenate([ids, self.ids[leaf][good]]), np.concatenate([scores, found[good]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
        return ids, scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The `k` nearest of `vectors` for each of `queries`; both have vec_id and embedding.

    Only vectors of the query's length are candidates.  Vectors that are null,
    zero or hold a null, NaN or infinite component take no part, and of rows
    with the same vec_id one counts.
    """
    def usable(rows: DataFrame) -> DataFrame:
        whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        some = F.exists("embedding", lambda x: x != 0)
        return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null").where(whole & some).dropDuplicates(["vec_id"])

    vectors, queries = usable(vectors), usable(queries)
    blocks, groups = (max(1, -(-rows.count() // size)) for rows, size in ((vectors, CANDIDATES), (queries, QUERIES)))
    side = lambda rows, mine, own, other, others, query: rows.select(
        F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(mine),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other), "vec_id", "embedding", F.lit(query).alias("query"))
    both = side(vectors, "block", blocks, "group", groups, False).unionByName(side(queries, "group", groups, "block", blocks, True))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        asked, stored = rows[rows["query"]], rows[~rows["query"]]
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = Index(stored["vec_id"].to_numpy(), np.stack(stored["embedding"].to_list()))
        found = [(own, *index.nearest(own, query, k)) for own, query in zip(asked["vec_id"], asked["embedding"])]
        return pd.DataFrame({
            "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
            "vec_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])})

    near = both.groupBy("size", "block", "group").applyInPandas(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
