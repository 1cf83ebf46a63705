import numpy as np

from sortfloor.llm.neighbours import chi_square, nearest_vectors


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("sortfloor.llm.neighbours.CANDIDATES", 700)
    random = np.random.default_rng(1)
    vectors = random.normal(size=(2000, 24)) + 3 * random.normal(size=(20, 24))[np.arange(2000) % 20]
    vectors[1500:1510] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(rows, rows.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert abs(r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-9
    hits = 0
    for query, near in found.items():
        scores = np.round(vectors @ vectors[query], 9)
        scores[query] = -np.inf
        hits += len(set(near) & set(np.lexsort((np.arange(2000), -scores))[:10].tolist()))
    assert len(found) == 100 and hits >= 0.95 * 1000


def test_chi_square():
    draws = np.random.default_rng(0).chisquare(8, 200_000)
    assert all(abs((draws < x).mean() - chi_square(x)) < 0.005 for x in (2, 7.3, 15.5))
