import time

import pytest

from sortfloor.llm.pieces import SPACE, Pieces, default_model, tries
from sortfloor.llm.segmentation import Encoder, decode, document_segmentations, encode
from sortfloor.llm.token_counts import count_tokens

TEXTS = ["the cat", "a é\U0001d4b3\n b", "on to it", "x", "", " ", "aaa a", "  b", "the the"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load(default_model())


def every_path(text, pieces):
    """All segmentations of a text, best first."""
    text, out = SPACE + text.replace(" ", SPACE), []

    def go(at, score, ids):
        if at == len(text):
            out.append((score, ids))
        for end in range(at + 1, min(len(text), at + pieces.longest) + 1):
            piece = pieces.ids.get(text[at:end])
            if piece is not None:
                go(end, score + pieces.scores[piece], [*ids, piece])
            elif end == at + 1:
                go(end, score + pieces.unknown, [*ids, *pieces.byte_ids[list(text[at].encode())].tolist()])

    go(0, 0.0, [])
    return sorted(out, key=lambda path: -path[0])


@pytest.mark.parametrize("n", [1, 2, 5])
def test_n_best_match_all_paths(pieces, n):
    encoder = Encoder(TEXTS, pieces)
    for text, words in zip(TEXTS, encoder.split):
        if text:
            expected = every_path(text, pieces)
            found = encoder.encode(words, n)
            assert [s for s, _ in found] == pytest.approx([s for s, _ in expected[:n]])
            assert len({tuple(ids) for _, ids in found}) == len(found)
            assert all(any(ids.tolist() == e for _, e in expected) for _, ids in found)


def test_counts_are_those_of_the_best_path(pieces):
    texts = [*TEXTS, "z" * 3000, "word " * 50]
    encoder = Encoder(texts, pieces)
    assert count_tokens(texts, pieces) == [len(encoder.encode(words, 1)[0][1]) for words in encoder.split]


def test_shared_prefixes_score_as_alone(pieces):
    words = [SPACE + w for w in ("in", "inter", "internal", "internet", "intern", "other")]
    together = {w: s for trie in tries(set(words), pieces) for w, s in zip(trie.words, trie.ends(trie.best))}
    assert together == {w: next(tries({w}, pieces)).best[len(w), 0] for w in words}


def test_round_trip(spark, pieces):
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "id long, text string, scores_of string")
    encoded = encode(rows, pieces)
    decoded = decode(encoded.selectExpr("id", "scores_of", "segmentations[0] as ids"), pieces).collect()
    assert {r["id"]: r["text"] for r in decoded} == dict(enumerate(TEXTS))


def test_runner_up_is_decoded_too(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in document_segmentations(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i]["round_trip"] and rows[i]["next_round_trip"] is (None if rows[i]["next_score"] is None else True), text
    assert sum(r["next_round_trip"] is True for r in rows.values()) > 5


@pytest.mark.parametrize("letter", ["a", "\u00e9"])
def test_runs_of_one_letter_take_seconds(pieces, letter):
    for size in (2001, 100_000):
        start = time.monotonic()
        encoder = Encoder([letter * size], pieces)
        assert len(encoder.encode(encoder.split[0], 2)) == 2 and time.monotonic() - start < 60
