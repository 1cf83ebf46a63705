import pytest

WORDS = "the cat and dog sat on a mat while rain fell over quiet hills near old stone walls that kept sheep from wheat".split()

#: Made-up rows: nulls, empty and very long texts, copies, ties, odd characters.
ODD_TEXTS = [
    None, "", " \n\t ", "x", "...", "▁ a b \U0001d4b3 é", "12345 67890", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[::-1]),
    "lorem " * 30_000, "y" * 100_000, "a\x00b �", "\n".join(" ".join(WORDS[i:]) for i in range(9)), "mail a.b@c.de or +1 (234) 555-0199",
]


def odd_rows():
    rows = [(i, text, [None, "en", "fr"][i % 3], "s", len(text or ""), "clash", 1.5) for i, text in enumerate(ODD_TEXTS)]
    return rows


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Tables with odd rows and columns named like the operators' own results."""
    folder = str(tmp_path_factory.mktemp("odd"))
    save(spark, folder, odd_rows(), [(i, i % 2 if i % 5 else None, 0) for i in range(0, 15)],
         [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (20, [0.5, 0.5]), (7, [1.0])])
    return folder


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    save(spark, folder, [], [], [])
    return folder


def save(spark, folder, docs, labels, vectors):
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, score double"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
