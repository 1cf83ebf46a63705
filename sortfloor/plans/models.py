"""Training, scoring and evaluation jobs for the two classifiers.

* The **retest** model predicts whether a failing die passes on retest from
  28 standardised parametric values: an equal-weight soft vote of 5 nearest
  neighbours (inverse-distance weights), a 100-tree forest of depth 10 and a
  perceptron with hidden layers of 64 and 32 units.
* The **pattern** model assigns one of nine defect patterns to a wafer map
  from its 59 spatial features: an equal-weight soft vote of nine-class
  boosted trees (150 rounds, depth 5, rate 0.1) and a perceptron with hidden
  layers of 128, 64 and 32 units.

Both are trained on an 80/20 split within each label (seed 42), scored by
5-fold stratified cross-validation with scaling fitted inside each fold,
saved with their scaler, label order and feature names, and registered.
A model is trained once per table folder and training set: later jobs find
it in the registry by the training set's fingerprint.
"""

from __future__ import annotations

import json
import statistics
import zlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.operators import sampling
from sortfloor.operators.classifiers import VoteModel, argmax, fit_scaler, knn_predict, scale
from sortfloor.plans.load import model_store, store_for
from sortfloor.plans.maps import grid_feature_vectors, polar_feature_vectors
from sortfloor.operators import maps as M
from sortfloor.schemas import FEATURE_NAMES, GRID_PATTERN_LABELS, PATTERN_LABELS, RETEST_FEATURES
from sortfloor.session import checkpoint_dir, checkpointed
from sortfloor.sources import models as registry
from sortfloor.sources.tables import read_die_export, read_table, write_text

RETEST_PARAMS = {"neighbours": 5, "trees": 100, "depth": 10, "hidden": [64, 32], "iterations": 300}
PATTERN_PARAMS = {"rounds": 150, "depth": 5, "rate": 0.1, "hidden": [128, 64, 32], "iterations": 500}
RETEST_LABELS = [0, 1]
RETEST_FEATURE_NAMES = [f"param_{i + 1}" for i in range(RETEST_FEATURES)]
SEED = 42
FOLDS = 5
# Training rows that a model is fitted on; of larger sets, a sample.  Every row is scored.
LABELLED_ROWS = 200_000
# Part of every training fingerprint: raise it when feature or model code
# changes so that models trained by older code are not reused.
MODEL_VERSION = 3


# ------------------------------------------------------------ row sets ---

def retest_rows(spark: SparkSession, base_dir: str, finite: bool = True) -> DataFrame:
    """Retest samples with exactly 28 usable features, one per row_id."""
    r = read_table(spark, base_dir, "retest_samples")
    ok = F.size("features") == RETEST_FEATURES
    if finite:
        ok = ok & ~F.exists("features", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    else:
        ok = ok & ~F.exists("features", lambda x: F.isnan(x))
    return M.spread(r.where(ok), "row_id").dropDuplicates(["row_id"])


def retest_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """(row_id, features, y, label, split) of the labelled retest samples."""
    rows = retest_rows(spark, base_dir).where(F.col("label").isNotNull())
    rows = rows.select("row_id", "features", F.col("label").cast("int").alias("y"), "label")
    return sampling.stratified_split(rows, "label", ["row_id"], SEED)


def labelled_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.valid_maps(read_table(spark, base_dir, "wafer_maps"))


def pattern_training_set(spark: SparkSession, base_dir: str, feature_set: str = "polar") -> DataFrame:
    """(row_id = map_id, features, y, label, split) of the labelled maps."""
    maps = labelled_maps(spark, base_dir).where(F.col("label").isNotNull())
    polar = feature_set == "polar"
    labels = PATTERN_LABELS if polar else GRID_PATTERN_LABELS
    # Measured where the maps lie, spread over all tasks; the split then moves features, not cells.
    feats = (polar_feature_vectors if polar else grid_feature_vectors)(maps, ["map_id", "label"])
    feats = sampling.stratified_split(feats, "label", ["map_id"], SEED)
    y = (F.array_position(F.array(*[F.lit(v) for v in labels]), F.col("label")) - 1).cast("int")
    out = feats.where(F.col("features").isNotNull())
    return out.select(F.col("map_id").alias("row_id"), "features", y.alias("y"), "label", "split") \
        .where(F.col("y") >= 0)


def fingerprint(keys: DataFrame, key: str, label: str, content: str, params: dict) -> str:
    """A short digest of a training set's keys, labels and ``content`` (the
    column that features come from) and of the training parameters; the split
    is a function of these and the seed, so it needs no part of its own."""
    r = keys.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(key, label, content) % F.lit(1_000_000_007)).alias("h")).first()
    return f"v{MODEL_VERSION}s{SEED}n{r['n']}h{r['h']}p{zlib.crc32(repr(sorted(params.items())).encode())}"


def is_empty_set(tag: str) -> bool:
    """Whether a fingerprint describes a training set without rows."""
    return f"s{SEED}n0h" in tag


# ------------------------------------------------------------ training ---

def fitted(kind: str, train: DataFrame, labels: list, names: list[str], params: dict) -> VoteModel:
    """The vote model of ``train``, fitted on about ``LABELLED_ROWS`` of its rows at most."""
    return VoteModel.fit(kind, sampling.bounded_sample(train, ["row_id"], LABELLED_ROWS), labels, names, params)


def accuracy_of(model: VoteModel, rows: DataFrame) -> float:
    pred = model.predict(rows.select("row_id", "features"))
    j = pred.join(rows.select("row_id", "y"), "row_id")
    v = j.agg(F.avg((F.col("predicted") == F.col("y")).cast("double")).alias("a")).first()["a"]
    return float(v) if v is not None else 0.0


def cross_validate_rows(kind: str, train: DataFrame, labels: list, names: list[str], params: dict,
                        folds: int = FOLDS) -> list[dict]:
    """Per fold: the vote model (with its own scaling) fitted on the other
    folds and scored on this one.  Folds are fitted concurrently."""
    dealt = sampling.assign_folds(train, "y", ["row_id"], folds, SEED).transform(checkpointed)

    def one(f):
        fit_rows = dealt.where(F.col("fold") != f)
        held = dealt.where(F.col("fold") == f)
        n_held = held.count()
        # A fold with nothing to score, or nothing left to fit on, has no accuracy.
        if n_held == 0 or fit_rows.isEmpty():
            return {"fold": f, "rows": n_held, "accuracy": None}
        model = fitted(kind, fit_rows, labels, names, params)
        return {"fold": f, "rows": n_held, "accuracy": accuracy_of(model, held)}

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return sorted(pool.map(one, range(folds)), key=lambda r: r["fold"])


def _train(kind: str, rows: DataFrame, labels: list, names: list[str],
           params: dict, with_cv: bool = True) -> tuple[VoteModel, dict, DataFrame]:
    rows = rows.transform(checkpointed)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    with ThreadPoolExecutor(max_workers=2) as pool:
        cv_job = pool.submit(cross_validate_rows, kind, train, labels, names, params) if with_cv else None
        model = fitted(kind, train, labels, names, params)
        cv = cv_job.result() if cv_job else []
    accs = [f["accuracy"] for f in cv if f["accuracy"] is not None]
    test_count = test.count()
    names_arr = F.array(*[F.lit(str(v)) for v in labels])
    scored = model.predict(test.select("row_id", "features"))
    held = scored.join(test.select("row_id", "y"), "row_id").select(
        "row_id", F.element_at(names_arr, F.col("y") + 1).alias("actual"),
        F.element_at(names_arr, F.col("predicted") + 1).alias("predicted"), "prob",
        *[c for c in scored.columns if c.endswith("_prob")])
    held = held.transform(checkpointed)
    test_acc = held.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    metrics = {
        "cv_accuracy_mean": statistics.fmean(accs) if accs else None,
        "cv_accuracy_std": statistics.pstdev(accs) if accs else None,
        "train_accuracy": accuracy_of(model, train),
        "test_accuracy": float(test_acc) if test_acc is not None else None,
        "test_rows": float(test_count),
        "folds": cv,
    }
    if kind == "pattern":
        metrics["feature_importance"] = model.feature_importance()
    if kind == "retest":
        shares = test.groupBy("y").count().collect()
        metrics["majority_share"] = max(r["count"] for r in shares) / test_count if test_count else None
    return model, metrics, held


MODEL_TYPES = {"retest": "retest_vote", "pattern": "pattern_vote", "grid_pattern": "grid_pattern_vote"}


def _setup(spark: SparkSession, base_dir: str, kind: str):
    if kind == "retest":
        rows = retest_training_set(spark, base_dir)
        keys = retest_rows(spark, base_dir).where(F.col("label").isNotNull())
        return rows, RETEST_LABELS, RETEST_FEATURE_NAMES, RETEST_PARAMS, "retest_samples", \
            lambda: fingerprint(keys, "row_id", "label", "features", RETEST_PARAMS)
    polar = kind == "pattern"
    rows = pattern_training_set(spark, base_dir, "polar" if polar else "grid")
    labels = PATTERN_LABELS if polar else GRID_PATTERN_LABELS
    return rows, labels, FEATURE_NAMES, PATTERN_PARAMS, ("PR_polar" if polar else "PR_grid"), \
        lambda: fingerprint(
            labelled_maps(spark, base_dir).where(F.col("label").isNotNull()), "map_id", "label", "cells", PATTERN_PARAMS)


def registered(spark: SparkSession, base_dir: str, kind: str, retrain: bool = False) -> dict | None:
    """Registry row of the model of ``kind`` ('retest', 'pattern' or
    'grid_pattern') trained on this folder's training set,
    training and registering it first when none matches or ``retrain`` asks
    for it; None when the folder has no training rows."""
    store = model_store(spark)
    rows, labels, names, params, stem, digest = _setup(spark, base_dir, kind)
    tag = digest()
    if is_empty_set(tag):
        return None
    found = None if retrain else registry.newest(store, MODEL_TYPES[kind], tag)
    if found is not None:
        return found
    # The grid model only serves the report; it is evaluated on its held-out
    # rows but not cross-validated.
    model, metrics, held = _train("retest" if kind == "retest" else "pattern", rows, labels, names, params,
                                  with_cv=kind != "grid_pattern")
    product, version = (("retest", "samples") if kind == "retest" else (None, None))
    registry.register(store, model, f"{stem}_{tag}", MODEL_TYPES[kind], metrics["test_accuracy"] or 0.0, product,
                      version, metrics, {"test_predictions": held})
    return registry.newest(store, MODEL_TYPES[kind], tag)


def _required(spark: SparkSession, base_dir: str, kind: str, retrain: bool = False) -> dict:
    found = registered(spark, base_dir, kind, retrain)
    if found is None:
        raise ValueError(f"{base_dir} holds no training rows for the {kind} model")
    return found


def both_required(spark: SparkSession, base_dir: str) -> dict[str, dict]:
    """Registry rows of the pattern and the retest model; missing ones are trained side by side."""
    kinds = ("pattern", "retest")
    checkpoint_dir(spark)  # settled before two jobs share it
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        return dict(zip(kinds, pool.map(lambda kind: _required(spark, base_dir, kind), kinds)))


def trained(spark: SparkSession, base_dir: str, kind: str) -> tuple[VoteModel, dict, DataFrame]:
    """(model, metrics, training rows) of the registered model of ``kind``."""
    found = _required(spark, base_dir, kind)
    store = model_store(spark)
    rows = _setup(spark, base_dir, kind)[0]
    return registry.load_model(found["path"]), registry.load_metrics(store, found["path"]), rows


def metrics_of(spark: SparkSession, base_dir: str, kind: str, retrain: bool = False) -> dict:
    found = _required(spark, base_dir, kind, retrain)
    return registry.load_metrics(model_store(spark), found["path"])


def held_out(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Stored predictions of the held-out rows: (row_id, actual, predicted,
    prob and member probabilities)."""
    found = _required(spark, base_dir, kind)
    return registry.load_extra(model_store(spark), found["path"], "test_predictions")


def newest_model(spark: SparkSession, base_dir: str, kind: str) -> VoteModel:
    """The newest registered model of a kind, trained first if there is none."""
    return trained(spark, base_dir, kind)[0]


def signature_model(spark: SparkSession, base_dir: str) -> VoteModel | None:
    """The grid pattern model of a folder, trained if none is registered; None without labelled maps."""
    found = registered(spark, base_dir, "grid_pattern")
    return None if found is None else registry.load_model(found["path"])


# ---------------------------------------------------- split and scaling ---

def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """80/20 train/test split of the labelled maps within each label (seed 42)."""
    maps = labelled_maps(spark, base_dir).where(F.col("label").isNotNull()).select("map_id", "label")
    return sampling.stratified_split(maps, "label", ["map_id"], SEED).select("map_id", "label", "split")


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retest feature vectors standardised with the population statistics of all usable rows."""
    rows = retest_rows(spark, base_dir, finite=False)
    mean, std = fit_scaler(rows, "features", RETEST_FEATURES)
    return rows.select("row_id", scale(F.col("features"), mean, std).alias("scaled"))


def knn_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled retest sample predicted from its five nearest other samples."""
    rows = retest_rows(spark, base_dir, finite=False).where(F.col("label").isNotNull())
    mean, std = fit_scaler(rows, "features", RETEST_FEATURES)
    ref = rows.select("row_id", scale(F.col("features"), mean, std).alias("vec"),
                      F.col("label").cast("long").alias("y")).transform(checkpointed)
    pred = knn_predict(ref.select("row_id", "vec"), ref, 2, RETEST_PARAMS["neighbours"], exclude_self=True)
    out = pred.join(rows.select("row_id", "label"), "row_id")
    p = F.col("prob")[1]
    return out.select("row_id", "label", p.alias("p_pass"), F.when(p > 0.5, 1).otherwise(0).alias("predicted"))


def _member_output(spark: SparkSession, base_dir: str, member: str) -> DataFrame:
    held = held_out(spark, base_dir, "retest")
    p = F.col(f"{member}_prob")[1]
    return held.select(F.col("row_id"), F.col("actual").cast("int").alias("label"), p.alias("p_pass"),
                       F.when(p > 0.5, 1).otherwise(0).alias("predicted"))


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out retest rows scored by the 100-tree forest of the retest model."""
    return _member_output(spark, base_dir, "forest")


def mlp_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out retest rows scored by the 64-32 perceptron of the retest model."""
    return _member_output(spark, base_dir, "mlp")


def _labelled(prob_col, labels):
    return F.element_at(F.array(*[F.lit(v) for v in labels]), argmax(prob_col) + 1)


def boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out maps scored by the nine-class boosted trees of the pattern model."""
    held = held_out(spark, base_dir, "pattern")
    return held.select(F.col("row_id").alias("map_id"), F.col("actual").alias("label"),
                       _labelled(F.col("boosted_prob"), PATTERN_LABELS).alias("predicted"),
                       F.array_max("boosted_prob").alias("p_max"))


# ----------------------------------------------------- train and predict ---

def _value(v):
    return None if v is None else float(v)


def _metric_rows(spark: SparkSession, metrics: dict, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n, _value(metrics.get(n))) for n in names], "metric string, value double")


def train_retest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, cross-validate and register the retest vote model; its metrics."""
    metrics = metrics_of(spark, base_dir, "retest", retrain=True)
    return _metric_rows(spark, metrics, ["cv_accuracy_mean", "cv_accuracy_std", "train_accuracy",
                                         "test_accuracy", "majority_share"])


def train_pattern_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, cross-validate and register the pattern vote model; its metrics."""
    metrics = metrics_of(spark, base_dir, "pattern", retrain=True)
    return _metric_rows(spark, metrics, ["cv_accuracy_mean", "cv_accuracy_std", "train_accuracy",
                                         "test_accuracy"])


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold stratified accuracy of the retest vote model on its training rows."""
    metrics = metrics_of(spark, base_dir, "retest")
    return spark.createDataFrame([(f["fold"], f["rows"], _value(f["accuracy"])) for f in metrics["folds"]],
                                 "fold int, rows bigint, accuracy double")


def predict_retest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retest outcome of the unlabelled retest samples with the newest retest model."""
    model = newest_model(spark, base_dir, "retest")
    model.check(RETEST_FEATURE_NAMES, RETEST_LABELS)
    rows = retest_rows(spark, base_dir).where(F.col("label").isNull())
    p = F.col("prob")[1]
    return model.predict(rows.select("row_id", "features")).select(
        "row_id", p.alias("p_pass"), F.when(p > 0.5, 1).otherwise(0).alias("predicted"))


def predict_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect pattern of every unlabelled wafer map with the newest pattern model."""
    model = newest_model(spark, base_dir, "pattern")
    model.check(FEATURE_NAMES, PATTERN_LABELS)
    maps = labelled_maps(spark, base_dir).where(F.col("label").isNull())
    feats = polar_feature_vectors(maps).select(F.col("map_id").alias("row_id"), "features")
    pred = model.predict(feats)
    return pred.select(F.col("row_id").alias("map_id"), _labelled(F.col("prob"), model.labels).alias("predicted"),
                       F.array_max("prob").alias("p_max"))


# ------------------------------------------------------------ evaluation ---

def test_predictions(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """(row_id, actual, predicted) label names of the held-out rows."""
    return held_out(spark, base_dir, kind).select("row_id", "actual", "predicted")


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the pattern and retest models."""
    parts = []
    for name, found in both_required(spark, base_dir).items():
        p = registry.load_extra(model_store(spark), found["path"], "test_predictions")
        parts.append(p.agg(F.count(F.lit(1)).alias("test_rows"),
                           F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
                     .select(F.lit(name).alias("model"), "test_rows", "accuracy"))
    return parts[0].unionByName(parts[1])


def report_of(pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per true label, with macro and
    weighted averages."""
    support = pred.groupBy(F.col("actual").alias("label")).agg(F.count(F.lit(1)).alias("support"),
                                                              F.sum((F.col("actual") == F.col("predicted"))
                                                                    .cast("long")).alias("correct"))
    predicted = pred.groupBy(F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("n_pred"))
    j = support.join(predicted, "label", "left")
    precision = F.when(F.coalesce("n_pred", F.lit(0)) > 0, F.col("correct") / F.col("n_pred")).otherwise(0.0)
    recall = F.col("correct") / F.col("support")
    per = j.select("label", precision.alias("precision"), recall.alias("recall"), "support")
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall")
                / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per = per.withColumn("f1", f1).select("label", "precision", "recall", "f1", F.col("support").cast("bigint"))
    total = F.sum("support")
    macro = per.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.cast("bigint").alias("support"))
    weighted = per.agg(F.lit("weighted avg").alias("label"),
                       (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
                       (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
                       (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
                       total.cast("bigint").alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def confusion_of(pred: DataFrame, labels: list[str]) -> DataFrame:
    """Counts for every pair of labels (zeros included) and row shares."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual string, predicted string")
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    j = grid.join(counts, ["actual", "predicted"], "left").withColumn("count", F.coalesce("count", F.lit(0))
                                                                       .cast("bigint"))
    from pyspark.sql import Window
    row_total = F.sum("count").over(Window.partitionBy("actual"))
    return j.select("actual", "predicted", "count", (F.col("count") / F.greatest(row_total, F.lit(1)))
                    .alias("row_share"))


def per_class_of(pred: DataFrame) -> DataFrame:
    return pred.groupBy(F.col("actual").alias("label")).agg(
        F.count(F.lit(1)).alias("support"),
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-label precision, recall, F1 and support of the pattern model on held-out maps."""
    return report_of(test_predictions(spark, base_dir, "pattern"))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out maps by true and predicted pattern, with row shares."""
    return confusion_of(test_predictions(spark, base_dir, "pattern"), PATTERN_LABELS)


def per_class_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of held-out maps of each true pattern labelled correctly."""
    return per_class_of(test_predictions(spark, base_dir, "pattern"))


def top_features(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most important polar features of the boosted trees."""
    return top_features_of(spark, metrics_of(spark, base_dir, "pattern")["feature_importance"], k)


def top_features_of(spark: SparkSession, imp: list[float], k: int = 20) -> DataFrame:
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))[:k]
    return spark.createDataFrame([(r + 1, FEATURE_NAMES[i], float(imp[i])) for r, i in enumerate(order)],
                                 "rank int, feature string, importance double")


def evaluate_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation of both models: metrics, and per model the classification
    report, confusion matrix, per-class accuracy and top features written as
    JSON beside the store's evaluation folder."""
    store, models = store_for(spark, base_dir), model_store(spark)
    rows = []
    out = f"{store.path('evaluation')}"
    for name, found in both_required(spark, base_dir).items():
        metrics = registry.load_metrics(models, found["path"])
        for metric in ("cv_accuracy_mean", "cv_accuracy_std", "train_accuracy", "test_accuracy", "test_rows"):
            rows.append((name, metric, _value(metrics.get(metric))))
        pred = registry.load_extra(models, found["path"], "test_predictions")
        labels = PATTERN_LABELS if name == "pattern" else [str(v) for v in RETEST_LABELS]
        report_of(pred).coalesce(1).write.mode("overwrite").json(f"{out}/{name}/classification_report")
        confusion_of(pred, labels).coalesce(1).write.mode("overwrite").json(f"{out}/{name}/confusion_matrix")
        per_class_of(pred).coalesce(1).write.mode("overwrite").json(f"{out}/{name}/per_class_accuracy")
        if name == "pattern":
            top_features_of(spark, metrics["feature_importance"]).coalesce(1).write.mode("overwrite").json(f"{out}/{name}/top_features")
    result = spark.createDataFrame(rows, "model string, metric string, value double")
    write_text(spark, f"{out}/evaluation_results.json",
               json.dumps({m: {k: v for (mm, k, v) in rows if mm == m} for m in ("pattern", "retest")}))
    return result


def score_wafer_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pattern and retest predictions for every wafer map, summarised per
    pattern with the retest pass rate; predictions and the summary are
    written to the store."""
    store = store_for(spark, base_dir)
    pattern, retest = (registry.load_model(found["path"]) for found in both_required(spark, base_dir).values())
    pattern.check(FEATURE_NAMES, PATTERN_LABELS)
    retest.check(RETEST_FEATURE_NAMES, RETEST_LABELS)
    maps = labelled_maps(spark, base_dir)
    feats = polar_feature_vectors(maps).select(F.col("map_id").alias("row_id"), "features").transform(checkpointed)
    pp = pattern.predict(feats).select("row_id", _labelled(F.col("prob"), pattern.labels).alias("pattern"))
    rp = retest.predict(feats.select("row_id", F.slice("features", 1, RETEST_FEATURES).alias("features"))) \
        .select("row_id", F.col("predicted").alias("retest_pass"))
    pred = pp.join(rp, "row_id").withColumnRenamed("row_id", "map_id")
    pred.write.mode("overwrite").parquet(store.path("wafer_predictions"))
    pred = spark.read.parquet(store.path("wafer_predictions"))
    rate = F.round(F.avg("retest_pass"), 4)
    totals = pred.agg(F.count(F.lit(1)).alias("wafers"), rate.alias("retest_pass_rate"))
    per = pred.groupBy("pattern").agg(F.count(F.lit(1)).alias("wafers"))
    rate_value = totals.first()["retest_pass_rate"]
    summary = per.withColumn("retest_pass_rate", F.lit(rate_value)).unionByName(
        totals.select(F.lit(None).cast("string").alias("pattern"), "wafers", "retest_pass_rate"))
    summary.coalesce(1).write.mode("overwrite").json(store.path("wafer_prediction_summary"))
    return summary.select("pattern", F.col("wafers").cast("bigint"), F.col("retest_pass_rate").cast("double"))


def wafer_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect pattern of every die-data failure map, from its grid features,
    by the grid pattern model; maps under 5 rows or columns get null."""
    return wafer_signatures_of(read_die_export(spark, base_dir), newest_model(spark, base_dir, "grid_pattern"))


def wafer_signatures_of(dies: DataFrame, model: VoteModel) -> DataFrame:
    """(lot, wafer, sbin, signature) of the failure maps of ``dies``."""
    masks = M.failure_mask(dies)
    feats = grid_feature_vectors(masks).withColumn("row_id", F.monotonically_increasing_id()).transform(checkpointed)
    pred = model.predict(feats.where(F.col("features").isNotNull()).select("row_id", "features"))
    sig = pred.select("row_id", _labelled(F.col("prob"), model.labels).alias("signature"))
    return feats.join(sig, "row_id", "left").select(*M.MAP_KEY, "signature")
