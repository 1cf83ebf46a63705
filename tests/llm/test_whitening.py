import numpy as np
import pytest
from pyspark.sql import functions as F

from sortfloor.llm.whitening import directions, embedding_components, fixed_point, singular_squares, whiten


@pytest.mark.parametrize("kind", ["plain", "graded", "equal values", "missing rank", "diagonal"])
def test_directions_are_singular_vectors(kind):
    random = np.random.default_rng(3)
    for size in (1, 2, 3, 7, 24, 60):
        m = random.normal(size=(size + 4, size))
        if kind == "graded":
            m *= 10.0 ** random.uniform(-4, 4, size)
        if kind == "equal values":
            m = np.linalg.qr(m)[0] * np.where(np.arange(size) < size // 2, 2.0, 1.0)
        if kind == "missing rank":
            m[:, size // 2 :] = m[:, : size - size // 2]
        if kind == "diagonal":
            m = np.eye(size)
        r = np.linalg.qr(m, mode="r")
        squares, axes = directions(r, min(8, size))
        expected = np.linalg.svd(m)[1][: len(squares)] ** 2
        assert np.allclose(squares, expected, rtol=1e-10, atol=1e-13 * expected[0])
        good = squares > 1e-12 * squares[0]
        white = (r @ axes)[:, good] / np.sqrt(squares[good])
        assert np.allclose(white.T @ white, np.eye(good.sum()), atol=1e-7)


def test_tiny_singular_values_keep_their_digits():
    # The product of the squares is the square of the product of the diagonal.
    a, b = 10.0 ** -np.arange(12), 10.0 ** -np.arange(1, 12)
    assert np.isclose(np.log(singular_squares(a, b)).sum(), 2 * np.log(a).sum(), rtol=1e-13)


def test_embeddings(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    rows = table.select("vec_id", "embedding").collect()
    x = np.floor(1024 * np.array([r["embedding"] for r in rows], float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    covariance = (x - sums / n).T @ (x - sums / n) / n
    values, vectors = np.linalg.eigh(covariance)
    found = {(r["vec_id"], r["component"]): r for r in embedding_components(spark, sf0001).collect()}
    assert len(found) == 8 * n
    for c in range(1, 9):
        mine = np.array([found[r["vec_id"], c]["whitened"] for r in rows])
        plain = (x - sums / n) @ vectors[:, -c] / np.sqrt(values[-c])
        assert np.allclose(mine, plain, atol=1e-8) or np.allclose(mine, -plain, atol=1e-8)
        one = found[rows[0]["vec_id"], c]
        assert np.isclose(one["explained"], values[-c] / values.sum(), rtol=1e-9) and one["identity_error"] < 1e-9
    assert [found[r["vec_id"], 1]["deviation"] for r in rows] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]


def test_odd_vectors(spark, odd_folder, empty_folder):
    rows = embedding_components(spark, odd_folder).orderBy("vec_id", "component").collect()
    # Null, NaN and short vectors are left out; copies and zeros stay; all points lie on a plane.
    assert [(r["vec_id"], r["component"]) for r in rows] == [(i, c) for i in (0, 1, 3, 20) for c in (1, 2)]
    assert {r["n"] for r in rows} == {4} and rows[0]["whitened"] == rows[2]["whitened"] and rows[0]["identity_error"] < 1e-9
    assert embedding_components(spark, empty_folder).count() == 0


def test_equal_vectors_have_no_components(spark):
    vectors = spark.createDataFrame([(None, [1.0, 2.0], "x")] * 3 + [(1, [], "y"), (2, [1e300, 1.0], "z")], "id long, v array<double>, n string")
    rows = whiten(vectors.select("id", fixed_point(F.col("v")).alias("vector"))).collect()
    assert len(rows) == 3 and all(r["whitened"] == [None, None] and r["deviation"] == 0 and r["identity_error"] is None for r in rows)


def test_deviation_beyond_a_long_is_null(spark):
    vectors = spark.createDataFrame([([2**31 - 1],), ([0],), ([-(2**31)],), ([5],)], "vector array<long>")
    assert [r["deviation"] for r in whiten(vectors).orderBy("vector").collect()].count(None) == 2
