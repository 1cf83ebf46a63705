import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortfloor.operators import classifiers, learners, sampling
from sortfloor.operators.classifiers import VoteModel, argmax, fit_scaler, knn_predict, scale, soft_vote
from sortfloor.plans.models import confusion_of, per_class_of, report_of


def test_split_counts_and_independence_of_partitioning(spark):
    rows = [(i, "a" if i % 3 else ("b" if i % 2 else "c")) for i in range(1, 240)]
    df = spark.createDataFrame(rows, "map_id long, label string")
    one = sampling.stratified_split(df.repartition(1), "label", ["map_id"], 42, buckets=8)
    many = sampling.stratified_split(df.repartition(7), "label", ["map_id"], 42, buckets=8)
    a = {r.map_id: r.split for r in one.collect()}
    b = {r.map_id: r.split for r in many.collect()}
    assert a == b
    counts = {}
    for i, lab in rows:
        counts.setdefault(lab, [0, 0])
        counts[lab][0] += 1
        counts[lab][1] += a[i] == "test"
    for n, t in counts.values():
        assert t == math.floor(0.2 * n + 0.5)
    other = {r.map_id: r.split for r in sampling.stratified_split(df, "label", ["map_id"], 7).collect()}
    assert other != a


def test_folds_are_balanced_within_labels(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(103)], "row_id long, y int")
    folds = sampling.assign_folds(df, "y", ["row_id"], 5, 42).groupBy("y", "fold").count().collect()
    by = {}
    for r in folds:
        by.setdefault(r.y, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in by.values())


def _brute_knn(X, y, ids, k):
    out = {}
    for i in range(len(X)):
        d = np.sqrt(((X - X[i]) ** 2).sum(1))
        order = sorted((d[j], ids[j], y[j]) for j in range(len(X)) if j != i)[:k]
        zero = [t for t in order if t[0] == 0]
        if zero:
            w = {c: sum(1 for t in zero if t[2] == c) for c in (0, 1)}
        else:
            w = {c: sum(1 / t[0] for t in order if t[2] == c) for c in (0, 1)}
        out[ids[i]] = w[1] / (w[0] + w[1])
    return out


def test_knn_matches_brute_force_with_ties_and_copies(spark):
    rng = np.random.default_rng(3)
    X = rng.integers(0, 3, size=(40, 4)).astype(float)
    X[5] = X[6]
    y = rng.integers(0, 2, size=40)
    ids = np.arange(100, 140)
    df = spark.createDataFrame([(int(i), [float(v) for v in x], int(c)) for i, x, c in zip(ids, X, y)],
                               "row_id long, vec array<double>, y long")
    want = _brute_knn(X, y, ids, 5)
    # All rows at once, blocks of about eight rows, and blocks smaller than a neighbourhood.
    for max_bytes in (1 << 30, 300, 100):
        got = {r.row_id: r.prob[1] for r in knn_predict(df.select("row_id", "vec"), df, 2, 5, exclude_self=True,
                                                          max_bytes=max_bytes).collect()}
        assert set(got) == set(want)
        assert all(math.isclose(got[i], want[i], abs_tol=1e-12) for i in want)


def test_a_row_without_neighbours_has_no_votes(spark):
    df = spark.createDataFrame([(1, [0.5], 1)], "row_id long, vec array<double>, y long")
    assert knn_predict(df.select("row_id", "vec"), df, 2, exclude_self=True).first().prob == [None, None]
    assert knn_predict(df.select("row_id", "vec"), df.where("y = 0"), 2).first().prob == [None, None]


def test_bounded_sample_keeps_small_sets_whole(spark):
    from sortfloor.operators.sampling import bounded_sample
    rows = spark.range(10_000)
    assert bounded_sample(rows, ["id"], 10_000).count() == 10_000
    taken = [r.id for r in bounded_sample(rows, ["id"], 1_000).orderBy("id").collect()]
    assert 850 < len(taken) < 1150
    assert taken == [r.id for r in bounded_sample(rows.repartition(3), ["id"], 1_000).orderBy("id").collect()]


def test_scaler_population_statistics(spark):
    df = spark.createDataFrame([([1.0, 7.0],), ([2.0, 7.0],), ([3.0, 7.0],)], "features array<double>")
    mean, std = fit_scaler(df, "features", 2)
    got = [r.s for r in df.select(scale(F.col("features"), mean, std).alias("s")).collect()]
    assert np.allclose(got, [[-1.2247449, 0], [0, 0], [1.2247449, 0]])


def test_soft_vote_averages_probabilities(spark):
    df = spark.createDataFrame([([0.6, 0.4], [0.6, 0.4], [0.1, 0.9]), ([0.5, 0.5], [0.5, 0.5], [0.5, 0.5])],
                               "a array<double>, b array<double>, c array<double>")
    p = soft_vote(F.col("a"), F.col("b"), F.col("c"))
    rows = df.select(argmax(p).alias("k")).collect()
    assert [r.k for r in rows] == [1, 0]


def test_report_and_confusion(spark):
    pred = spark.createDataFrame([("x", "x"), ("x", "y"), ("y", "y"), ("y", "y"), ("z", "y")],
                                 "actual string, predicted string")
    rep = {r.label: r for r in report_of(pred).collect()}
    assert math.isclose(rep["y"].precision, 0.5) and math.isclose(rep["y"].recall, 1.0)
    assert rep["z"].precision == 0.0 and rep["z"].f1 == 0.0 and rep["macro avg"].support == 5
    conf = {(r.actual, r.predicted): (r["count"], r.row_share) for r in confusion_of(pred, ["x", "y", "z"]).collect()}
    assert len(conf) == 9 and conf[("x", "y")] == (1, 0.5) and conf[("z", "z")] == (0, 0.0)
    acc = {r.label: (r.support, r.accuracy) for r in per_class_of(pred).collect()}
    assert acc == {"x": (2, 0.5), "y": (2, 1.0), "z": (1, 0.0)}


def test_vote_model_survives_save_and_load(spark, tmp_path):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(120, 6))
    y = (np.abs(X).mean(1) > 0.8).astype(int)
    df = spark.createDataFrame([(i, [float(v) for v in x], int(c)) for i, (x, c) in enumerate(zip(X, y))],
                               "row_id long, features array<double>, y int")
    params = {"neighbours": 5, "trees": 10, "depth": 4, "hidden": [8], "iterations": 50}
    model = VoteModel.fit("retest", df, [0, 1], [f"f{i}" for i in range(6)], params)
    scored = model.predict(df.select("row_id", "features")).collect()
    before = sorted((r.row_id, tuple(r.prob)) for r in scored)
    assert len(scored) == 120
    assert all(math.isclose(r.prob[1], (r.knn_prob[1] + r.forest_prob[1] + r.mlp_prob[1]) / 3) for r in scored)
    model.save(str(tmp_path / "m"))
    loaded = VoteModel.load(str(tmp_path / "m"))
    after = sorted((r.row_id, tuple(r.prob)) for r in loaded.predict(df.select("row_id", "features")).collect())
    assert before == after
    names = [f"f{i}" for i in range(6)]
    loaded.check(names, [0, 1])
    for features, labels in ((names[:5], [0, 1]), (names[::-1], [0, 1]), (names, [1, 0])):
        with pytest.raises(ValueError):
            loaded.check(features, labels)


def test_cross_validation_with_empty_folds(spark):
    from sortfloor.plans.models import cross_validate_rows
    from sortfloor.session import checkpoint_dir
    checkpoint_dir(spark)
    rows = [(i, [float(i % 3), float(i)], i % 2) for i in range(6)]
    df = spark.createDataFrame(rows, "row_id long, features array<double>, y int")
    params = {"neighbours": 2, "trees": 3, "depth": 2, "hidden": [3], "iterations": 5}
    folds = cross_validate_rows("retest", df, [0, 1], ["a", "b"], params)
    assert [f["rows"] for f in folds] == [2, 2, 2, 0, 0]
    assert [f["accuracy"] is None for f in folds] == [False, False, False, True, True]


def test_every_row_is_scored_when_fitting_uses_a_sample(spark, monkeypatch):
    from sortfloor.plans import models as P
    monkeypatch.setattr(P, "LABELLED_ROWS", 60)
    rows = [(i, [float(i % 7), float(i % 3)], i % 2, "test" if i % 5 == 0 else "train") for i in range(300)]
    df = spark.createDataFrame(rows, "row_id long, features array<double>, y int, split string")
    params = {"neighbours": 2, "trees": 3, "depth": 2, "hidden": [3], "iterations": 5}
    _, metrics, held = P._train("retest", df, [0, 1], ["a", "b"], params)
    assert sorted(r.row_id for r in held.collect()) == list(range(0, 300, 5))
    assert metrics["test_rows"] == 60 and sum(f["rows"] for f in metrics["folds"]) == 240


def test_node_sums_equal_plain_counts():
    from sortfloor.operators.learners import BINS, class_counts, histograms, paired
    rng = np.random.default_rng(1)
    bins, y = rng.integers(0, BINS, (3000, 5)).astype(np.uint8), rng.integers(0, 3, 3000)
    for rows, nodes in ((None, 2), (np.arange(0, 3000, 7), 2), (np.arange(1000), 40)):
        chosen = np.arange(3000) if rows is None else rows
        local = rng.integers(0, nodes, len(chosen))
        want = np.zeros((nodes, 5, BINS, 3))
        for node, i in zip(local, chosen):
            want[node, np.arange(5), bins[i], y[i]] += 1
        assert (histograms(paired(bins), rows, local, nodes, class_counts(y, 3))[:, :5] == want).all()


def test_a_split_adds_up_its_smaller_side_only():
    from sortfloor.operators.learners import BINS, class_counts, grow, purity
    rng = np.random.default_rng(3)
    bins, added = rng.integers(0, BINS, (4000, 5)).astype(np.uint8), []
    y = ((bins[:, 0] > 11) ^ (bins[:, 1] > 6) ^ (rng.random(4000) < 0.1)).astype(int)

    def sums(rows):
        added.append(4000 if rows is None else len(rows))
        return class_counts(y, 2)(rows)

    quick, _ = grow(bins, sums, 4, purity)
    plain, _ = grow(bins, class_counts(y, 2), 4, purity, exact=False)
    assert len(added) == 5 and max(added[2:]) <= 2000
    assert all((getattr(quick, part) == getattr(plain, part)).all() for part in ("feature", "cut", "left", "value"))


def test_large_sets_boost_like_small_ones(monkeypatch):
    from sortfloor.operators import learners
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 4))
    y = (x[:, 0] * x[:, 1] > 0).astype(int) + (x[:, 2] > 1)
    small = learners.Boosted.fit(x, y, 3, 5, 3).chances(x)
    monkeypatch.setattr(learners, "LARGE", 100)
    assert np.allclose(small, learners.Boosted.fit(x, y, 3, 5, 3).chances(x), atol=1e-6)


def test_many_copies_need_no_exhaustive_search(monkeypatch):
    from sortfloor.operators import classifiers as C
    monkeypatch.setattr(C, "_exact_top", None)
    rng = np.random.default_rng(2)
    vecs, ids = np.tile(rng.normal(size=(30, 4)), (50, 1)), np.arange(1500)
    distance, near, _ = C.nearest_rows(ids, vecs, ids, vecs, ids % 2, 5, True)
    assert (distance == 0).all()
    assert near[31].tolist() == [1, 61, 91, 121, 151]


def test_one_far_row_does_not_widen_the_search(monkeypatch):
    from sortfloor.operators import classifiers as C
    pairs, inner = [], C._near_pairs

    def counted(*args):
        found = inner(*args)
        pairs.append(len(found[0]))
        return found

    monkeypatch.setattr(C, "_near_pairs", counted)
    rng = np.random.default_rng(5)
    vecs, ids = rng.normal(size=(2000, 4)), np.arange(2000)
    vecs[7] = 1e9
    distance, near, _ = C.nearest_rows(ids[:100], vecs[:100], ids, vecs, ids % 2, 5, True)
    plain = np.sqrt(((vecs[:100, None] - vecs[None]) ** 2).sum(axis=2))
    plain[ids[:100], ids[:100]] = np.inf
    assert (near == plain.argsort(axis=1)[:, :5]).all() and np.allclose(distance, np.sort(plain, axis=1)[:, :5])
    assert sum(pairs) < 100 * 200


def test_large_labelled_sets_stay_off_the_driver(spark, monkeypatch):
    from sortfloor.operators import classifiers as C
    monkeypatch.setattr(C, "_shared_neighbours", None)
    wide = F.transform(F.sequence(F.lit(1), F.lit(28)), lambda i: (F.col("id") % (i + 50)).cast("double"))
    rows = spark.range(60_000).select(F.col("id").alias("row_id"), wide.alias("vec"), (F.col("id") % 2).alias("y"))
    got = knn_predict(rows.where("row_id < 3").select("row_id", "vec"), rows, 2).collect()
    assert sorted((r.row_id, r.prob[1]) for r in got) == [(0, 0.0), (1, 1.0), (2, 0.0)]


def test_both_models_are_trained_side_by_side(spark, monkeypatch):
    import threading
    from sortfloor.plans import models as P
    both = threading.Barrier(2, timeout=20)

    def train(_spark, _folder, kind):
        both.wait()
        return {"path": kind}

    monkeypatch.setattr(P, "_required", train)
    assert P.both_required(spark, "/none") == {"pattern": {"path": "pattern"}, "retest": {"path": "retest"}}


def test_few_query_rows_still_keep_all_cores_busy(spark, monkeypatch):
    from sortfloor.operators import classifiers as C
    monkeypatch.setattr(C, "KNN_LEAST_ROWS", 10)
    rng = np.random.default_rng(6)
    X, y, ids = rng.normal(size=(300, 4)), rng.integers(0, 2, 300), np.arange(300)
    df = spark.createDataFrame([(int(i), x.tolist(), int(c)) for i, x, c in zip(ids, X, y)], "row_id long, vec array<double>, y long")
    got = {r.row_id: r.prob[1] for r in knn_predict(df, df, 2, 5, exclude_self=True, max_bytes=5000).collect()}
    want = _brute_knn(X, y, ids, 5)
    assert all(math.isclose(got[i], want[i], abs_tol=1e-12) for i in want)


def test_a_perceptron_shared_by_tasks_equals_one_of_a_single_task(spark, monkeypatch):
    random = np.random.default_rng(3)
    x = random.normal(size=(240, 4))
    y = (x[:, 0] > 0) + (x[:, 1] > 0)
    df = spark.createDataFrame([(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, y))], "row_id long, vec array<double>, y int")
    params = {"rounds": 2, "depth": 2, "rate": 0.1, "hidden": [6, 5], "iterations": 12}
    dealt = []
    shared = classifiers.fit_shared_perceptron
    monkeypatch.setattr(classifiers, "fit_shared_perceptron", lambda df, parts, *a: dealt.append(parts) or shared(df, parts, *a))
    (_, one), (_, many) = (classifiers.fit_pattern(df, 3, params, task_rows=n) for n in (240, 70))
    assert dealt == [4]
    assert np.allclose(one.chances(x), many.chances(x), atol=1e-9)


def test_a_forest_scores_only_the_features_that_it_drew():
    random = np.random.default_rng(5)
    bins, y, seen = random.integers(0, learners.BINS, (300, 7)).astype(np.uint8), random.integers(0, 3, 300), set()

    def score(counts):
        seen.add(counts.shape[1])
        return learners.purity(counts)

    tree, _ = learners.grow(bins, learners.class_counts(y, 3), 4, score, random)
    assert seen == {3} and len(set(tree.feature[tree.feature >= 0])) > 3
