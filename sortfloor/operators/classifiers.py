"""Classifier building blocks on Spark: standardisation, exact k nearest
neighbours, boosted trees for many classes, soft voting, and a vote model that saves and loads as one folder.

Features travel as ``array<double>``; they become ML vectors only at the
Spark ML estimators.  Class probabilities are ``array<double>`` in the
model's label order.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import (MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.operators.learners import Boosted, Perceptron
from sortfloor.session import checkpointed

# Largest block of labelled rows (rows x features x 8 bytes) that one task
# searches.  A set that fits in one block goes through the driver to every executor.
KNN_BLOCK_BYTES = 8 * 1024 * 1024

# Most and fewest query rows that one task looks up in a block when there are several.
KNN_QUERY_ROWS = 50_000
KNN_LEAST_ROWS = 5_000

# Distances that are held at once, and labelled rows in a group of which the nearest is found first.
KNN_PAIRS = 2_000_000
KNN_GROUP = 32

# Error of a squared distance in single precision, as a share of the squares that it is made of; generous.
KNN_ERROR = 1e-4

# Rows that one task passes through a perceptron in every iteration.
PERCEPTRON_ROWS = 10_000


# -------------------------------------------------------- standardising ---

def fit_scaler(df: DataFrame, col: str, width: int) -> tuple[list[float], list[float]]:
    """Population mean and std of each position; a constant position uses 1.
    One aggregate row comes back to the driver."""
    aggs = []
    for i in range(width):
        aggs += [F.avg(F.col(col)[i]).alias(f"m{i}"), F.stddev_pop(F.col(col)[i]).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    mean = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(width)]
    std = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 1.0 for i in range(width)]
    return mean, [s if s > 0 and not math.isnan(s) else 1.0 for s in std]


def scale(col: Column, mean: list[float], std: list[float]) -> Column:
    m = F.array(*[F.lit(v) for v in mean])
    s = F.array(*[F.lit(v) for v in std])
    return F.transform(col, lambda x, i: (x - F.element_at(m, i + 1)) / F.element_at(s, i + 1))


# ----------------------------------------------------- nearest neighbours ---

def _exact_top(q, vecs, ids, ys, qid, k, exclude_self):
    """Exact k nearest rows of one query by explicit differences."""
    d = np.sqrt(((vecs - q) ** 2).sum(axis=1))
    if exclude_self:
        d[ids == qid] = np.inf
    order = np.lexsort((ids, d))[:k]
    return d[order], ids[order], ys[order]


def _near_pairs(q: np.ndarray, vecs: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``q``, row of ``vecs``) that hold the m nearest rows of every row of ``q``.

    ``vecs`` are the labelled rows with their squares as a last column, in single precision.
    Squared distances come from a matrix product, less the query's own square.
    Of m groups of labelled rows each has a member within ``bound``, so no row beyond
    it, rounding errors allowed for, can be among the m nearest.  Only groups with a member
    that near are looked through."""
    own = (q * q).sum(axis=1)
    with np.errstate(over="ignore", invalid="ignore"):
        d = np.concatenate([-2.0 * q, np.ones((len(q), 1))], axis=1).astype(np.float32) @ vecs.T
    groups = len(vecs) // KNN_GROUP
    grouped = groups * KNN_GROUP if groups >= m else 0
    least = d[:, :grouped].reshape(len(q), KNN_GROUP, groups).min(axis=1) if grouped else d
    bound = np.partition(least, m - 1, axis=1)[:, m - 1]
    # Rows that near are no longer than the query and the distance together, which limits their errors.
    bound = bound + KNN_ERROR * (own + np.abs(bound + own))
    row, at = np.nonzero(d[:, grouped:] <= bound[:, None])
    if not grouped:
        return row, at
    near, group = np.nonzero(least <= bound[:, None])
    members = group[:, None] + groups * np.arange(KNN_GROUP)
    pair, member = np.nonzero(d[near[:, None], members] <= bound[near, None])
    return np.concatenate([near[pair], row]), np.concatenate([members[pair, member], at + grouped])


def nearest_rows(qid, q, ids, vecs, ys, k, exclude_self):
    """Distances, ids and classes of the k nearest labelled rows of each query row, exactly.

    Candidates come from squared distances by matrix product (fast, with
    rounding error), all copies and ties among them.  They are ranked by exact
    distances computed from differences, ties broken by smaller id.
    Places without a neighbour have class -1."""
    n_ref, kk = len(ids), min(k, len(ids))
    best_d = np.full((len(q), k), np.inf)
    best_id = np.full((len(q), k), np.iinfo(np.int64).max, dtype=np.int64)
    best_y = np.full((len(q), k), -1, dtype=np.int64)
    if not kk:
        return best_d, best_id, best_y
    with np.errstate(over="ignore"):
        single = np.concatenate([vecs, (vecs * vecs).sum(axis=1, keepdims=True)], axis=1).astype(np.float32)
    step = max(1, KNN_PAIRS // n_ref)
    for s0 in range(0, len(q), step):
        qc, own = q[s0:s0 + step], qid[s0:s0 + step]
        row, at = _near_pairs(qc, single, min(n_ref, kk + bool(exclude_self)))
        if exclude_self:
            other = ids[at] != own[row]
            row, at = row[other], at[other]
        exact = np.empty(len(row))
        for i in range(0, len(row), KNN_PAIRS // 16):
            part = slice(i, i + KNN_PAIRS // 16)
            exact[part] = np.sqrt(((qc[row[part]] - vecs[at[part]]) ** 2).sum(axis=1))
        order = np.lexsort((ids[at], exact, row))
        counts = np.bincount(row, minlength=len(qc))
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        order, place = order[place < kk], place[place < kk]
        to = s0 + row[order], place
        best_d[to], best_id[to], best_y[to] = exact[order], ids[at[order]], ys[at[order]]
        # Several labelled rows with the query's own id, or distances that are no numbers.
        for r in np.flatnonzero(counts < kk):
            best_d[s0 + r, :kk], best_id[s0 + r, :kk], best_y[s0 + r, :kk] = _exact_top(
                qc[r], vecs, ids, ys, own[r], kk, exclude_self)
    best_y[np.isinf(best_d)] = -1
    return best_d, best_id, best_y


def _matrix(vecs: pd.Series) -> np.ndarray:
    return np.stack(vecs.to_numpy()).astype(np.float64)


def _shared_neighbours(labelled: DataFrame, k: int, exclude_self: bool):
    """A column function (row_id, vec) -> neighbours; every executor holds all of ``labelled``."""
    rows = labelled.toPandas()
    ref = labelled.sparkSession.sparkContext.broadcast(
        (rows["row_id"].to_numpy(np.int64), _matrix(rows["vec"]) if len(rows) else None, rows["y"].to_numpy(np.int64)))

    def find(row_id: pd.Series, vec: pd.Series) -> pd.DataFrame:
        if not len(vec):
            return pd.DataFrame({"nd": [], "ny": []})
        d, _, y = nearest_rows(row_id.to_numpy(np.int64), _matrix(vec), *ref.value, k, exclude_self)
        return pd.DataFrame({"nd": list(d), "ny": list(y)})

    return F.pandas_udf(find, "nd array<double>, ny array<long>")


def _block_neighbours(query: DataFrame, labelled: DataFrame, blocks: int, k: int, exclude_self: bool) -> DataFrame:
    """(row_id, neighbours) for any number of labelled rows.

    Every pair of a block of labelled rows and a group of query rows is one
    task's work; the k nearest of each block are merged by query row.  Groups are
    small enough to keep all cores busy, and each pair has a partition of its own
    or nearly so, because the rows are few beside the work they make."""
    n, cores = query.count(), query.sparkSession.sparkContext.defaultParallelism
    size = min(KNN_QUERY_ROWS, max(KNN_LEAST_ROWS, n * blocks // (4 * cores)))
    groups = max(1, math.ceil(n / size))

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n):
        return F.pmod(F.xxhash64("row_id"), F.lit(n)).cast("int")

    stored = labelled.select(part(blocks).alias("block"), every(groups).alias("group"), "row_id", "vec", "y")
    asked = query.select(every(blocks).alias("block"), part(groups).alias("group"), "row_id", "vec")

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or wanted.empty:
            return pd.DataFrame({"row_id": [], "nd": [], "nid": [], "ny": []})
        qid = wanted["row_id"].to_numpy(np.int64)
        d, i, y = nearest_rows(qid, _matrix(wanted["vec"]), rows["row_id"].to_numpy(np.int64), _matrix(rows["vec"]),
                               rows["y"].to_numpy(np.int64), k, exclude_self)
        return pd.DataFrame({"row_id": qid, "nd": list(d), "nid": list(i), "ny": list(y)})

    stored, asked = (side.repartition(4 * blocks * groups, "block", "group") for side in (stored, asked))
    found = stored.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(
        search, "row_id long, nd array<double>, nid array<long>, ny array<long>")
    flat = found.select("row_id", F.explode(F.arrays_zip("nd", "nid", "ny")).alias("c")).where("c.ny >= 0")
    merged = flat.groupBy("row_id").agg(F.slice(F.array_sort(F.collect_list(F.col("c"))), 1, k).alias("m"))
    return merged.select("row_id", F.struct(F.col("m.nd").alias("nd"), F.col("m.ny").alias("ny")).alias("_near"))


def _vote_weights(nd: Column, ny: Column, n_classes: int) -> Column:
    """Class probabilities of k neighbours weighted by 1 / distance; when a
    neighbour is at distance 0 only those vote, with equal weight.  Without a
    neighbour they are null."""
    pairs = F.filter(F.arrays_zip(nd.alias("d"), ny.alias("y")), lambda p: p["y"] >= 0)
    exact = F.exists(pairs, lambda p: p["d"] == 0)

    def weight(p):
        return F.when(exact, F.when(p["d"] == 0, 1.0).otherwise(0.0)).otherwise(1.0 / p["d"])

    total = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + weight(p))

    def class_weight(c):
        return F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.when(p["y"] == c, weight(p)).otherwise(0.0))

    return F.array(*[F.try_divide(class_weight(c), total) for c in range(n_classes)])


def with_neighbour_votes(query: DataFrame, labelled: DataFrame, n_classes: int, name: str, k: int = 5,
                         exclude_self: bool = False, max_bytes: int = KNN_BLOCK_BYTES) -> DataFrame:
    """Adds the exact k-nearest-neighbour class probabilities as the column ``name``.

    ``query`` has row_id and vec; ``labelled`` has (row_id, vec, y) with y a
    class index.  Distances are Euclidean; ties at the k-th place go to the
    smaller row_id.  Labelled rows of at most ``max_bytes`` are sent to every
    executor; more are searched in blocks of that size, where they lie.
    """
    ref = labelled.select("row_id", "vec", "y")
    n = ref.count()
    blocks = max(1, math.ceil(n * len(ref.first()["vec"]) * 8 / max_bytes)) if n else 1
    if blocks == 1:
        near = query.withColumn("_near", _shared_neighbours(ref, k, exclude_self)("row_id", "vec"))
    else:
        near = query.join(_block_neighbours(query, ref, blocks, k, exclude_self), "row_id", "left")
    votes = F.when(F.col("_near").isNotNull(), _vote_weights(F.col("_near.nd"), F.col("_near.ny"), n_classes))
    return near.withColumn(name, votes).drop("_near")


def knn_predict(query: DataFrame, labelled: DataFrame, n_classes: int, k: int = 5,
                exclude_self: bool = False, max_bytes: int = KNN_BLOCK_BYTES) -> DataFrame:
    """(row_id, prob array) of the exact k nearest neighbours of every query row."""
    return with_neighbour_votes(query.select("row_id", "vec"), labelled, n_classes, "prob", k, exclude_self,
                                max_bytes).select("row_id", "prob")


# --------------------------------------------------------------- voting ---

def soft_vote(*probs: Column) -> Column:
    """Equal-weight average of the members' class-probability arrays."""
    total = probs[0]
    for p in probs[1:]:
        total = F.zip_with(total, p, lambda a, b: a + b)
    return F.transform(total, lambda v: v / len(probs))


def argmax(prob: Column) -> Column:
    """0-based index of the largest probability; the lower class on a tie."""
    return (F.array_position(prob, F.array_max(prob)) - 1).cast("int")


# ------------------------------------------------------- Spark ML members ---

def _label(col, n_classes: int):
    """A label column that declares its number of classes, so a training
    set that lacks a class still gets a model over all classes."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes, "name": "label"}}
    return col.cast("double").alias("label", metadata=meta)


def _ml_input(df: DataFrame, n_classes: int, vec: str = "vec", y: str = "y") -> DataFrame:
    return df.select(array_to_vector(vec).alias("features"), _label(F.col(y), n_classes))


def fit_forest(df: DataFrame, n_classes: int, trees: int = 100, depth: int = 10, seed: int = 42):
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(_ml_input(df, n_classes))


def fit_mlp(df: DataFrame, layers: list[int], iterations: int, seed: int = 42):
    return MultilayerPerceptronClassifier(layers=layers, maxIter=iterations, seed=seed).fit(
        _ml_input(df, layers[-1]))


def fit_shared_perceptron(df: DataFrame, parts: int, sizes: tuple[int, ...], iterations: int) -> Perceptron:
    """The perceptron of `Perceptron.fit`, its slopes added up by `parts` tasks in every iteration.

    The rows stay on the executors; a task returns one number for each weight.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"x": [_matrix(rows["vec"]).tobytes()], "y": [rows["y"].to_numpy(np.int64).tobytes()]})

    dealt = df.select("row_id", "vec", "y").repartition(parts, "row_id").sortWithinPartitions("row_id")
    held = dealt.mapInPandas(blocks, "x binary, y binary").rdd.map(
        lambda b: (np.frombuffer(b.x).reshape(-1, sizes[0]), np.frombuffer(b.y, np.int64))).persist(StorageLevel.MEMORY_AND_DISK)
    rows = held.map(lambda b: len(b[1])).sum()

    def add(model: Perceptron, slopes: list[np.ndarray]) -> None:
        def summed(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[list[np.ndarray]]:
            own = [np.zeros_like(p) for layer in model.layers for p in layer]
            for x, y in part:
                model.add_slopes(own, x, y, rows)
            yield own

        for own in held.mapPartitions(summed).collect():
            for total, g in zip(slopes, own):
                total += g

    try:
        return Perceptron.descend(add, sizes, iterations)
    finally:
        held.unpersist()


def fit_pattern(df: DataFrame, n_classes: int, params: dict, task_rows: int = PERCEPTRON_ROWS) -> tuple[Boosted, Perceptron]:
    """Boosted trees and a perceptron, trained side by side.

    Boosting goes through the rows hundreds of times.  Spark ML's boosted trees take
    several jobs for each tree and know two classes only; the bounded training set
    (`row_id`, `vec`, `y`) fits in one task, and models of different folds train side by side.
    The perceptron takes more work for each row, so with over `task_rows` rows several tasks share it.
    """
    def boosted(x: np.ndarray, y: np.ndarray) -> Boosted:
        return Boosted.fit(x, y, n_classes, params["rounds"], params["depth"], params["rate"])

    def perceptron(x: np.ndarray, y: np.ndarray) -> Perceptron:
        return Perceptron.fit(x, y, n_classes, tuple(params["hidden"]), params["iterations"])

    def trained(fit):
        def train(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("row_id")
            return pd.DataFrame({"model": [pickle.dumps(fit(_matrix(rows["vec"]), rows["y"].to_numpy()))]})

        return pickle.loads(df.groupBy().applyInPandas(train, "model binary").first()["model"])

    parts = math.ceil(df.count() / task_rows)
    with ThreadPoolExecutor(max_workers=2) as pool:
        trees = pool.submit(trained, boosted)
        if parts > 1:
            sizes = (len(df.first()["vec"]), *params["hidden"], n_classes)
            network = pool.submit(fit_shared_perceptron, df, parts, sizes, params["iterations"])
        else:
            network = pool.submit(trained, perceptron)
        return trees.result(), network.result()


def with_pattern_probabilities(df: DataFrame, models: tuple[Boosted, Perceptron]) -> DataFrame:
    """Adds the class probabilities `boosted_prob` and `mlp_prob`, given the array column `vec`."""
    fixed = df.sparkSession.sparkContext.broadcast(models)

    def score(vecs: pd.Series) -> pd.DataFrame:
        if not len(vecs):
            return pd.DataFrame({"boosted": [], "mlp": []})
        x = _matrix(vecs)
        return pd.DataFrame({name: list(m.chances(x)) for name, m in zip(("boosted", "mlp"), fixed.value)})

    scored = df.withColumn("_both", F.pandas_udf(score, "boosted array<double>, mlp array<double>")("vec"))
    return scored.withColumns({"boosted_prob": F.col("_both.boosted"), "mlp_prob": F.col("_both.mlp")}).drop("_both")


def with_probability(df: DataFrame, model, name: str) -> DataFrame:
    """Adds the class probabilities of a Spark ML classifier, given the vector column ``features``."""
    named = model.setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_class")
    return named.transform(df).withColumn(name, vector_to_array("_prob")).drop("_prob", "_raw", "_class")


ROWS_PER_PARTITION = 20_000


def training_partitions(df: DataFrame) -> int:
    return max(1, math.ceil(df.count() / ROWS_PER_PARTITION))


# ----------------------------------------------------------- vote model ---

RETEST_MEMBERS = ("knn", "forest", "mlp")


class VoteModel:
    """Standardisation followed by an equal-weight soft vote of members.

    ``labels`` fixes the class order; a class index is a position in it.
    """

    def __init__(self, kind: str, labels: list, feature_names: list[str], mean: list[float],
                 std: list[float], members: dict, params: dict):
        self.kind, self.labels, self.feature_names = kind, list(labels), list(feature_names)
        self.mean, self.std, self.members, self.params = mean, std, members, params

    # ---- fitting

    @classmethod
    def fit(cls, kind: str, train: DataFrame, labels: list, feature_names: list[str], params: dict,
            threads: int = 12) -> "VoteModel":
        """``train`` has (row_id, features array, y class index)."""
        from sortfloor.session import checkpoint_dir
        checkpoint_dir(train.sparkSession)
        width = len(feature_names)
        mean, std = fit_scaler(train, "features", width)
        scaled = train.select("row_id", scale(F.col("features"), mean, std).alias("vec"), "y")
        # Iterative learners run one Spark job per step, so the training set
        # is held in as few partitions as its size allows.
        scaled = scaled.coalesce(training_partitions(train)).transform(checkpointed)
        n_classes = len(labels)
        if kind != "retest":
            return cls(kind, labels, feature_names, mean, std, {"pattern": fit_pattern(scaled, n_classes, params)}, params)
        with ThreadPoolExecutor(max_workers=threads) as pool:
            jobs = {"forest": pool.submit(fit_forest, scaled, n_classes, params["trees"], params["depth"]),
                    "mlp": pool.submit(fit_mlp, scaled, [width, *params["hidden"], n_classes], params["iterations"])}
            members = {k: f.result() for k, f in jobs.items()}
        members["knn"] = scaled.select("row_id", "vec", "y")
        return cls(kind, labels, feature_names, mean, std, members, params)

    # ---- scoring

    def check(self, feature_names: list[str], labels: list | None = None) -> None:
        """Refuse inputs whose features or label order differ from the training set's."""
        if list(feature_names) != self.feature_names:
            raise ValueError(f"model expects the features {self.feature_names}, got {list(feature_names)}")
        if labels is not None and list(labels) != self.labels:
            raise ValueError(f"model label order {self.labels} differs from {list(labels)}")

    def predict(self, df: DataFrame, exclude_self: bool = False) -> DataFrame:
        """row_id, prob, predicted class index and each member's own
        ``<member>_prob`` for rows (row_id, features), in one pass over them."""
        n_classes = len(self.labels)
        x = df.select("row_id", scale(F.col("features"), self.mean, self.std).alias("vec"))
        x = x.withColumn("features", array_to_vector("vec"))
        if self.kind != "retest":
            x = with_pattern_probabilities(x, self.members["pattern"])
        for member in RETEST_MEMBERS if self.kind == "retest" else ():
            if member == "knn":
                x = with_neighbour_votes(x, self.members["knn"], n_classes, "knn_prob",
                                         self.params.get("neighbours", 5), exclude_self)
            else:
                x = with_probability(x, self.members[member], f"{member}_prob")
        own = [c for c in x.columns if c.endswith("_prob")]
        return x.select("row_id", soft_vote(*map(F.col, own)).alias("prob"), *own).withColumn(
            "predicted", argmax(F.col("prob")))

    def feature_importance(self) -> list[float]:
        """Share of each feature in the gains of the boosted trees."""
        return self.members["pattern"][0].importance(len(self.feature_names)).tolist()

    # ---- persistence

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        for name, m in self.members.items():
            if isinstance(m, DataFrame):
                m.write.mode("overwrite").parquet(f"{path}/{name}")
            elif name == "pattern":
                spark.createDataFrame([(pickle.dumps(m),)], "model binary").coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")
            else:
                m.write().overwrite().save(f"{path}/{name}")
        meta = {"kind": self.kind, "labels": self.labels, "feature_names": self.feature_names,
                "mean": self.mean, "std": self.std, "members": sorted(self.members), "params": self.params}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite") \
            .text(f"{path}/meta")

    @classmethod
    def load(cls, path: str) -> "VoteModel":
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])

        def one(name):
            if name == "knn":
                return spark.read.parquet(f"{path}/{name}")
            if name == "forest":
                return RandomForestClassificationModel.load(f"{path}/{name}")
            if name == "mlp":
                return MultilayerPerceptronClassificationModel.load(f"{path}/{name}")
            return pickle.loads(spark.read.parquet(f"{path}/{name}").first()["model"])

        # Members are independent artefacts; reading them concurrently hides
        # the per-file latency of the many small tree tables.
        with ThreadPoolExecutor(max_workers=12) as pool:
            members = dict(zip(meta["members"], pool.map(one, meta["members"])))
        return cls(meta["kind"], meta["labels"], meta["feature_names"], meta["mean"], meta["std"], members,
                   meta["params"])
