from hypothesis import given, settings
from hypothesis import strategies as st

from sortfloor.llm.repetition import collapse, passage_digests, repeated_passages
from sortfloor.llm.text import documents

piece = st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=20), st.integers(1, 15))
text = st.lists(piece, max_size=5).map(lambda parts: [w for words, times in parts for w in words * times])


def every_run(words):
    """All runs by comparing each word with the one `period` later, for each period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, p, e - s) for (s, e), p in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(text, min_size=1, max_size=4))
def test_runs_match_plain_search(texts):
    for words, (count, runs, kept) in zip(texts, collapse([" ".join(w) for w in texts])):
        expected = every_run(words)
        assert count == len(words) and [(r["start"], r["period"], r["length"]) for r in runs] == expected
        dropped = {i for s, p, n in expected for i in range(s + p, s + n)}
        assert kept == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_texts():
    words = [f"w{i}" for i in range(5000)]
    (_, runs, kept), (_, same, _) = collapse([" ".join(words * 7 + words[:9]), "na " * 200_000])
    assert runs == [{"start": 0, "length": 35_009, "period": 5000}] and kept == " ".join(words)
    assert same == [{"start": 0, "length": 200_000, "period": 1}]


def test_digests(spark, odd_folder, empty_folder):
    docs = documents(spark, odd_folder)
    rows = {r["doc_id"]: r for r in passage_digests(docs).collect()}
    assert len(rows) == docs.count()
    assert rows[0]["n_runs"] == 0 and rows[0]["start"] is None and rows[0]["runs_sha256"] == rows[7]["runs_sha256"]
    assert tuple(rows[10])[1:6] == (1, 0, 30_000, 1, 30_000_000)
    doubled = repeated_passages(docs.union(docs).withColumn("doc_id", docs["doc_id"] * 0)).count()
    assert doubled == 2 * len(rows) and passage_digests(documents(spark, empty_folder)).count() == 0


def test_the_run_with_most_periods(spark):
    # Two runs with four periods each, and a longer one with three.
    parts = [list("abcdefgh") * 4, ["x"], list("ijklmnop") * 4, ["y"], [str(i) for i in range(40)] * 3]
    docs = spark.createDataFrame([(1, " ".join(w for p in parts for w in p))], "doc_id long, text string")
    row = passage_digests(docs).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 0, 32, 8, 4000)
