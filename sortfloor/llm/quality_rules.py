"""Line-first cleaning: remove bad lines, then reject documents that lose too
much of their text.

Every line is judged on its own:

* punctuation: many words carry doubled or symbol marks (`word***`, `WORD!!`);
* navigation: words stand between separators (`Home | News | Contact`);
* boilerplate: licence and cookie notices make up much of the line, a word is
  said over and over, or the text already had the line.

Lines that fail are removed.  A document is rejected if the removed lines held
more than `MAX_LOST` of its words, or if it fails the document-wide limits on
length and repetition.
"""

from __future__ import annotations

import re
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.llm.text import documents, text_function

#: A text needs this many words, and at most this share of them may lie in
#: repeated windows of `WINDOW` words.
MIN_WORDS = 20
MAX_REPEATED = 0.3
WINDOW = 8

#: Share of a document's words that cleaning may remove.
MAX_LOST = 0.3

#: Share of a line's words that marks, separators, echoes or notices may reach.
MAX_MARKED = 0.3
MAX_SEPARATORS = 0.2
MAX_ECHOES = 0.3
MAX_NOTICES = 0.3

#: A notice is the sentence around a phrase of `BOILERPLATE`, up to so many words.
NOTICE_WORDS = 40
SENTENCE_END = re.compile(rb"(?<=[.!?])\s+")

SYMBOLS = "#*$%&|<>"
MARKED = re.compile(rb"[#*$%&<>~^]|([!?.,;:=_-])\1(?!\1*$)|[!?]{2}")
SEPARATORS = frozenset([b"|", b">", b"/", b"\xc2\xbb", b"\xe2\x80\xa2", b"\xc2\xb7"])
BOILERPLATE = re.compile(
    rb"(?i)all rights reserved|licensed under|released under the|terms of (use|service)|privacy policy"
    rb"|(accept|use of|uses|our) cookies|subscribe to our|click here"
)

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lost_words long, base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in windows that the text holds twice or more.

    Windows are numbered by doubling: equal pairs of equal halves get equal
    numbers, so memory stays in proportion to the text.  `window` is a power
    of two.
    """
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64)
    size = 1
    while size < window:
        pairs = codes[:-size] * (len(codes) + size) + codes[size:]
        distinct, codes = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        size *= 2
    starts = (np.bincount(codes)[codes] > 1).astype(np.int64)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    covered[: len(starts)] += starts
    covered[window:] -= starts
    return int((np.cumsum(covered[:-1]) > 0).sum())


def notice_words(line: bytes) -> int:
    """How many words of a line belong to licence, cookie or similar notices."""
    found = ((len(s.split()), len(BOILERPLATE.findall(s))) for s in SENTENCE_END.split(line))
    return sum(min(words, NOTICE_WORDS * phrases) for words, phrases in found)


def line_fails(line: bytes, words: list[bytes]) -> bool:
    """Whether the punctuation, navigation or boilerplate rule rejects a line."""
    n = len(words)
    if n > 2 and not SEPARATORS.isdisjoint(words) and sum(w in SEPARATORS for w in words) > MAX_SEPARATORS * n:
        return True
    if MARKED.search(line) and sum(bool(MARKED.search(w)) for w in words) > MAX_MARKED * n:
        return True
    if n > 3 and sum(map(eq, words, words[1:])) > MAX_ECHOES * n:
        return True
    return bool(BOILERPLATE.search(line)) and notice_words(line) > MAX_NOTICES * n


def assess(text: str, with_text: bool = False) -> tuple:
    """Counts, verdict and, if asked for, the text without its failed lines."""
    lost = repeats = 0
    everything: list[bytes] = []
    seen: set[bytes] = set()
    clean: list[bytes] = []
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        words = line.split()
        if words:
            again = line in seen
            repeats += again
            seen.add(line)
            if again or line_fails(line, words):
                lost += len(words)
                everything += words
                continue
            everything += words
        clean.append(line)
    total = len(everything)
    chars = len(text) - sum(text.count(c) for c in " \t\n\r\x0b\x0c")
    symbols = sum(text.count(c) for c in SYMBOLS)
    covered = repeated_words(everything)
    failed = total < MIN_WORDS or 100 * covered > round(100 * MAX_REPEATED) * total
    counts = (total, chars, symbols, repeats, covered, lost, failed, not failed and lost <= MAX_LOST * total)
    return (*counts, b"\n".join(clean).decode("utf-8", "surrogatepass")) if with_text else counts


#: Column functions: the verdict on a text, and the verdict with the cleaned text.
judge = text_function(assess, RESULT)
clean = text_function(lambda text: assess(text, True), f"{RESULT}, clean_text string")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept.

    A null text counts as empty, and a text of fewer than 20 words is rejected.
    """
    return documents(spark, folder).select("doc_id", judge("text").alias("v")).select("doc_id", "v.*")


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines; columns as before."""
    judged = docs.select("*", clean("text").alias("__verdict")).where("__verdict.kept")
    text = F.col("__verdict.clean_text")
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return judged.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns])
