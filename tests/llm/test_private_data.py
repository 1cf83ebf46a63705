import re
import time

from pyspark.sql import functions as F

from sortfloor.llm.private_data import PATTERNS, accepted_cells, credential_cells, listed, private_spans, proposals, redact, searched

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Made-up texts around the borders of the formats.
TEXTS = [
    "a@b.c_d@e.f.g x@y.z.@q.w", "1.2.3.4.5.6.7.8 999.1.1.1 0255.1.01.3 1.2.3.4.", "+1-----2 +12 (3) 4.5-6 7 8 9 0 1 2 3 4",
    "4111 1111 1111 1111- 4111111111111112", "é4785380592391139é 0 0", "a@" + "b." * 5000 + "c", "1-2 3" * 5000, "", None,
    "\U0001d4b3 a.b@c.de +1 (743) 555-3824",
]


def luhn(number):
    values = [int(c) for c in reversed(number)]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def valid(kind, value):
    number = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: max(map(int, value.split("."))) <= 255, "phone": lambda: 9 <= len(number) <= 15,
            "card": lambda: 13 <= len(number) <= 19 and luhn(number)}[kind]()


def test_fixed_formats_match_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in private_spans(docs, []).select("doc_id", listed(*PATTERNS).alias("spans")).collect():
        text = TEXTS[row["doc_id"]] or ""
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m.group())]
        assert row["spans"] == ",".join(spans)


def test_credentials_are_found_without_their_names(spark):
    # Made-up credentials: most have a name, which the trees may not use.
    key = lambda i: f"{i * 7919 + 4096:x}f3a9c07be21d56"[:18]
    named = [(i, f"see password={key(i)} there") for i in range(60)]
    plain = [(100 + i, "ordinary longwordswithoutdigitsinside and LONGCAPITALHEADLINES here = something") for i in range(60)]
    docs = spark.createDataFrame(named + plain + [(999, f"old value={key(77)} here")], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert out[3] == "see password=[SECRET] there" and out[999] == "old value=[SECRET] here"
    assert all(out[i] == text for i, text in plain)
    assert credential_cells(docs.where("doc_id between 100 and 200")) == []


def test_named_credentials_are_found_among_ordinary_assignments(spark):
    # Made-up passwords that look like the ordinary values around them.
    plain = [(i, f"chapter {i} has title = introduction here") for i in range(60)]
    docs = spark.createDataFrame([*plain, (100, "my password = swordfishes here")], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert out.pop(100) == "my password = [SECRET] here" and out == dict(plain)


def test_capitals_with_separators_are_searched(spark):
    # A made-up key, in a text with no other sign of one.
    docs = spark.createDataFrame([(1, "the key ABCD-EFGH-IJKL-MNOP opens it")], "doc_id long, text string")
    assert searched(docs).select(F.size(proposals(F.col("__text")))).first()[0] == 1


def test_threshold_keeps_the_asked_precision():
    # cell, held out, true, false, score
    scored = [(1, True, 100, 0, 0.9), (2, True, 50, 50, 0.7), (3, False, 1, 0, 0.8), (4, False, 1, 0, 0.95)]
    assert accepted_cells(scored) == [1, 4]


def test_redaction_merges_overlapping_spans(spark):
    docs = spark.createDataFrame([(1, "call +4111111111111111 or a@b.cd", 7)], "doc_id long, text string, n_chars long")
    row = redact(docs.withColumn("extra", F.lit(1))).first()
    assert row.asDict() == {"doc_id": 1, "text": "call +[CARD] or [EMAIL]", "n_chars": 23, "extra": 1}


def test_prose_after_a_colon_is_no_credential(spark):
    # Made-up sentences and credentials.
    texts = ["She knew the secret: patience and butter", "the token: yf83kdla92 works", "password:swordfishes", "secret: 'swordfishes'"]
    plain = [(10 + i, f"chapter {i} has title = introduction here") for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), *plain], "doc_id long, text string")
    out = [r["text"] for r in redact(docs).where("doc_id < 10").orderBy("doc_id").collect()]
    assert out == [texts[0], "the token: [SECRET] works", "password:[SECRET]", "secret: '[SECRET]'"]


def test_texts_full_of_matches_take_seconds(spark):
    # Made-up texts, the longest with a million characters: assignments, addresses and numbers.
    texts = ["k7=abcdefgh12 " * 70_000, "mail a@b.de now " * 15_000, "call +49 (30) 555-0199 or 10.1.2.3, " * 8_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    start = time.monotonic()
    out = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert time.monotonic() - start < 90
    assert out[1] == "mail [EMAIL] now " * 15_000 and out[2] == "call [PHONE] or [IP], " * 8_000
