from collections import Counter
from itertools import combinations

from sortfloor.llm.packing import best_boundaries, pack, pack_documents, token_count


def test_boundaries_have_the_least_padding():
    lengths, counts = [1, 3, 4, 8, 9, 20, 22], [5, 1, 7, 2, 2, 1, 3]
    padding = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))
    for k in (1, 2, 3, 4, 9):
        least = min(padding([*cut, 22]) for cut in combinations(lengths[:-1], min(k, 7) - 1))
        found = best_boundaries(lengths, counts, k)
        assert padding(found) == least and len(found) <= k


def test_batches_keep_the_budget_and_are_full(spark):
    rows = [(i, 0, 1 + i * i % 50) for i in range(500)]
    found = pack(spark.createDataFrame(rows, "doc_id long, part int, length int"), buckets=4, budget=200, shard=60).collect()
    assert sorted(tuple(r)[:3] for r in found) == rows
    batches = Counter((r["padded_length"], r["batch"]) for r in found)
    assert all(n * padded <= 200 for (padded, _), n in batches.items())
    for padded in {p for p, _ in batches}:
        sizes = [n for (p, _), n in sorted(batches.items()) if p == padded]
        assert set(sizes[:-1]) <= {200 // padded}


def test_long_texts_without_spaces_are_cut(spark):
    texts = ["one sentence été", "水" * 5000, "QUJD" * 9000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r[0] for r in docs.orderBy("doc_id").select(token_count(docs["text"])).collect()] == [5, 5001, 6001, 1]
    assert Counter(r["doc_id"] for r in pack_documents(docs).collect()) == {0: 1, 1: 2, 2: 2, 3: 1}
