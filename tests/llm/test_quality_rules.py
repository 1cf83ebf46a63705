from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortfloor.llm.quality_rules import assess, keep_clean_documents, repeated_words

CLEAN = "The hills were quiet that morning, and nobody on the farm had yet heard the rain that fell over the old stone walls."


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60))
def test_repeated_words_match_a_plain_count(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    assert repeated_words(words) == len(covered)


@pytest.mark.parametrize("junk", [
    "home*** news$$$ about### more&&& contact%%%", "BUY!! NOW!! CHEAP!! DEALS!!", "Home | News | About | Contact",
    "buy buy buy buy buy now now now now", "All rights reserved."])
def test_bad_lines_go_and_clean_ones_stay(junk):
    other = "Later, when the sun came out again, three children ran down to the river and counted the boats."
    *_, failed, kept, text = assess(f"{CLEAN}\n{junk}\n{other}", True)
    assert not failed and kept and text == f"{CLEAN}\n{other}"
    assert not assess("\n".join([CLEAN] + [f"{junk} {i}" for i in range(9)]))[7]


@pytest.mark.parametrize("end", [".", ""])
def test_a_long_line_may_mention_a_notice(end):
    story = [f"On day {i} ship {i * 7} passed island {i * 3} before noon{end}" for i in range(40)]
    text = " ".join([*story[:20], f"Their club later changed its privacy policy{end}", *story[20:]])
    assert assess(text, True)[-2:] == (True, text)


def test_counts():
    n_words, chars, symbols, lines, *_ = assess("é #b\n\nx  y\nx  y\n \nx y")
    assert (n_words, chars, symbols, lines) == (8, 9, 1, 1)


def test_kept_documents_have_the_same_columns(spark):
    docs = spark.createDataFrame([(1, f"{CLEAN}\nAll rights reserved.", 0), (2, "short", 0)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in keep_clean_documents(docs).collect()] == [(1, CLEAN, len(CLEAN))]
