"""Personal data and credentials in texts, found with Spark expressions only.

Emails, IP addresses, card and phone numbers follow fixed formats, which
validators confirm.  Credentials have no such format.  Two generators propose
them with high recall, and their spans may overlap: the value of any
assignment (`name = value`) and any long token.  Boosted trees then judge each
proposal by its format (length, share of digits, kinds of letters) and its
context (assignment marks, quotes).

The trees learn from all proposals in the corpus.  Proposals count as
credentials if a name such as `password` stands before them or if they begin
like the access keys of a well-known issuer; neither is a feature, so the
trees also find keys without a name and unknown issuers' keys.  Those with such
a name or beginning are accepted whatever the trees say.  Features are coarse,
so all proposals collapse to a few hundred feature vectors with counts before
training, and each vector is scored once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.llm.text import documents, fold

#: What each kind looks like.  Quantifiers are possessive where that leaves the
#: matches as they are, so that very long runs cost linear time and no stack.
#: The email address may start after a character outside its class or where
#: the match before it ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: A text without any of these has no span at all.
HINT = "[0-9@=:]|[A-Z_/+-]{16}"

IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CREDENTIAL_NAMES = "(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\\s?"

#: After a name, these make any value a credential; after a colon and a space, as in
#: prose, the value needs a second sign.
ASSIGNED = CREDENTIAL_NAMES + "(?:=\\s?[\"']?|:[\"']?|:\\s[\"'])$"
TOLD = CREDENTIAL_NAMES + ":\\s$"
SECOND_SIGN = "[0-9_/+@#$%&*]|[a-z][A-Z]"
ISSUER_PREFIXES = "^(?:AKIA|ASIA|ghp_|gho_|xox[abp]-|sk_live_|AIza)"

#: Generators: values of assignments, and long tokens with a digit or in capitals.
PROPOSALS = {
    "assigned": "[=:]\\s?[\"']?[^\\s\"'=:]{8,}+",
    "token": "(?:(?<![A-Za-z0-9_/+-])|\\G)(?:[A-Z0-9_/+-]{16,}+|(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+)",
}

#: Least share of true credentials among the proposals that are accepted.
TARGET_PRECISION = 0.99

FEATURES = {"length": 5, "digits": 5, "capitals": 3, "small": 3, "other": 2, "assigned": 2, "quoted": 2}
NO_SPANS = "cast(array() as array<struct<start:int,end:int,value:string,before:string>>)"


def chunks(items: Column, size: int = 256) -> Column:
    """An array cut into arrays of up to `size` items."""
    return F.transform(F.array(items), lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(all_) - 1, F.lit(0)) / size)), lambda i: F.slice(all_, i * size + 1, size)))[0]


def scan(items: Column, start: Column, none: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through an array with a small state and return all items that `step` gives out.

    `step` maps state and item to the new state and an array of items like those of `none`.
    Growing an array copies it, so the results of each chunk are gathered first.
    """
    def next_item(now: Column, item: Column) -> Column:
        state, given = step(now["state"], item)
        return F.struct(state.alias("state"), F.concat(now["out"], given).alias("out"))

    def next_chunk(done: Column, chunk: Column) -> Column:
        return F.aggregate(chunk, F.struct(done["state"].alias("state"), F.expr(none).alias("out")), next_item, lambda now: F.struct(
            now["state"].alias("state"), F.concat(done["out"], F.array(now["out"])).alias("out")))

    first = F.struct(start.alias("state"), F.filter(F.array(F.expr(none)), lambda _: F.lit(False)).alias("out"))
    return F.flatten(F.aggregate(chunks(items), first, next_chunk, lambda done: done["out"]))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code point positions, end exclusive.

    `before` has up to 24 characters before the match, back to the start of the match before it at most."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    earlier = F.concat(F.array(F.lit("")), values)

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        lead = F.concat(pair["earlier"], pair["gap"])
        before = F.substring(lead, F.greatest(F.length(lead) - 23, F.lit(1)), F.lit(24))
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        return F.coalesce(end, at), F.when(pair["value"].isNull(), F.expr(NO_SPANS)).otherwise(F.array(span))

    return scan(F.arrays_zip(values.alias("value"), gaps.alias("gap"), earlier.alias("earlier")), F.lit(0), NO_SPANS, step)


def searched(docs: DataFrame) -> DataFrame:
    """Adds `__text`, the text to search: empty unless it can hold a span.  Most
    texts have no digit or sign that a span needs, and so cost one quick look."""
    return docs.withColumn("__text", F.when(F.col("text").rlike(HINT), F.col("text")).otherwise(""))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    backwards = F.reverse(number)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
    "card": lambda value: F.when(F.length(digits(value)).between(13, 19), passes_luhn(digits(value))).otherwise(False),
    "phone": lambda value: F.length(digits(value)).between(9, 15),
}


def fixed_spans(text: Column, kind: str) -> Column:
    return F.filter(matches(text, PATTERNS[kind]), lambda span: VALID[kind](span["value"]))


def proposals(text: Column) -> Column:
    """Possible credentials: start, end, feature cell and weak label of each."""

    def described(span: Column, lead: Column) -> Column:
        value = F.substring(span["value"], lead + 1, F.length(span["value"]))
        start = span["start"] + lead
        before = F.concat(span["before"], F.substring(span["value"], F.lit(1), lead))
        size = F.length(value)
        share = lambda keep, parts: F.least(F.floor(F.length(F.regexp_replace(value, f"[^{keep}]", "")) * parts / size), F.lit(parts - 1))
        values = {
            "length": F.when(size < 12, 0).when(size < 16, 1).when(size < 24, 2).when(size < 48, 3).otherwise(4),
            "digits": F.when(~value.rlike("[0-9]"), 0).otherwise(1 + share("0-9", 4)),
            "capitals": share("A-Z", 3), "small": share("a-z", 3),
            "other": value.rlike("[^A-Za-z0-9]").cast("int"),
            "assigned": before.rlike("[=:]\\s?[\"']?$").cast("int"),
            "quoted": before.rlike("[\"']$").cast("int"),
        }
        cell = F.lit(0)
        for name, size_ in FEATURES.items():
            cell = cell * size_ + values[name]
        weak = before.rlike(ASSIGNED) | (before.rlike(TOLD) & value.rlike(SECOND_SIGN)) | value.rlike(ISSUER_PREFIXES)
        return F.struct(start.alias("start"), span["end"].alias("end"), cell.cast("int").alias("cell"), weak.alias("weak"))

    assigned = F.transform(matches(text, PROPOSALS["assigned"]),
                           lambda s: described(s, F.length(F.regexp_extract(s["value"], "^[=:]\\s?[\"']?", 0))))
    tokens = F.transform(matches(text, PROPOSALS["token"]), lambda s: described(s, F.lit(0)))
    # Both generators may propose the same; comparing all structs with each other takes too long.
    none = "cast(array() as array<struct<start:int,end:int,cell:int,weak:boolean>>)"
    first = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"), F.lit(-1).alias("cell"), F.lit(False).alias("weak"))
    return scan(F.array_sort(F.concat(assigned, tokens)), first, none, lambda last, now: (now, F.when(last == now, F.expr(none)).otherwise(F.array(now))))


def cell_features(cell: Column) -> list[Column]:
    out, base = [], 1
    for name, size in reversed(FEATURES.items()):
        out.append((F.floor(cell / base) % size).cast("double").alias(name))
        base *= size
    return out


def credential_cells(docs: DataFrame) -> list[int]:
    """Feature cells whose proposals are accepted as credentials.

    Trees are boosted on four folds of the documents; on the fifth, the lowest
    score is sought above which the asked share of proposals are credentials.
    If all proposals have the same weak label there is nothing to learn, and
    that label decides.
    """
    found = searched(docs).select(fold(F.col("doc_id"), 5).alias("fold"), F.explode(proposals(F.col("__text"))).alias("p"))
    cells = found.groupBy("p.cell", (F.col("fold") == 4).alias("held")).agg(
        F.count_if("p.weak").alias("true"), F.count_if(~F.col("p.weak")).alias("false"))
    # At most one row for each combination of features and fold.
    known = docs.sparkSession.createDataFrame(cells.collect(), cells.schema).coalesce(1).select("*", *cell_features(F.col("cell")))
    rows = known.select("cell", "held", "true", "false").collect()
    fitted = [r for r in rows if not r["held"]]
    if not sum(r["true"] for r in fitted) or not sum(r["false"] for r in fitted):
        return sorted({r["cell"] for r in rows if r["true"]})
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    labelled = vectors.select("held", "features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("true").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("false").cast("double").alias("weight")))).alias("y"))
    training = labelled.where("not held and y.weight > 0").select("features", "y.*").coalesce(1).cache()
    model = GBTClassifier(weightCol="weight", maxIter=8, maxDepth=3, stepSize=0.3, seed=1).fit(training)
    training.unpersist()
    scored = model.transform(vectors).select("cell", "held", "true", "false", vector_to_array("probability")[1].alias("score")).collect()
    return accepted_cells([tuple(r) for r in scored])


def accepted_cells(scored: list[tuple[int, bool, int, int, float]]) -> list[int]:
    """Cells (cell, held, true, false, score) above the calibrated threshold.

    Without held-out proposals the threshold is one half.
    """
    held = [r for r in scored if r[1]]
    threshold, true, false = (2.0, 0, 0) if held else (0.5, 0, 0)
    for score in sorted({r[4] for r in held}, reverse=True):
        true += sum(r[2] for r in held if r[4] == score)
        false += sum(r[3] for r in held if r[4] == score)
        if true >= TARGET_PRECISION * (true + false):
            threshold = score
    return sorted({r[0] for r in scored if r[4] >= max(threshold, 0.5)})


def without_overlap(spans: Column) -> Column:
    """Spans sorted by start; each that overlaps the one before it is merged into it."""
    none = "cast(array() as array<struct<start:int,end:int,kind:string>>)"
    span = lambda start, end, kind: F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))
    # The last span waits for the next one; a span behind all others makes it go.
    behind = span(F.lit(2**31 - 1), F.lit(2**31 - 1), F.lit(""))

    def step(last: Column, now: Column) -> tuple[Column, Column]:
        overlaps = last["end"] > now["start"]
        merged = span(last["start"], F.greatest(last["end"], now["end"]), last["kind"])
        return F.when(overlaps, merged).otherwise(now), F.when(overlaps | (last["end"] < 0), F.expr(none)).otherwise(F.array(last))

    return scan(F.concat(F.array_sort(spans), F.array(behind)), span(F.lit(-1), F.lit(-1), F.lit("")), none, step)


def private_spans(docs: DataFrame, cells: list[int]) -> DataFrame:
    """All columns of `docs`, and one array column `__<kind>` of spans for each kind.

    Credentials are the proposals in `cells` and those known by name or issuer.

    The kinds are email, ip, card, phone and secret; a span has start, end and
    kind.  A null text has none.
    """
    text = F.col("__text")
    of_kind = lambda spans, kind: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    secrets = F.filter(proposals(text), lambda p: p["weak"] | p["cell"].isin(cells))
    found = {f"__{kind}": of_kind(fixed_spans(text, kind), kind) for kind in PATTERNS}
    return searched(docs).withColumns(found | {"__secret": without_overlap(of_kind(secrets, "secret"))})


def listed(*kinds: str) -> Column:
    """`kind:start:end` of all spans, by kind as given and then by start."""
    spans = F.concat(*[F.col(f"__{kind}") for kind in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document.

    Counts of the kinds with a fixed format, a digest of their positions, and
    the positions of all spans including credentials.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    found = private_spans(docs, credential_cells(docs))
    return found.select(
        "doc_id", *[F.size(f"__{kind}").cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed(*PATTERNS).cast("binary"), 256).alias("base_sha256"), listed(*PATTERNS, "secret").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, such as `[EMAIL]`; columns as before."""
    found = private_spans(docs, credential_cells(docs))
    found = found.withColumn("__spans", without_overlap(F.concat(*[F.col(f"__{kind}") for kind in (*PATTERNS, "secret")])))
    text, spans = F.col("text"), F.col("__spans")

    def rewritten(chunk: Column) -> Column:
        """The text from the chunk's first span to its last one, read once; spans also have the end of the one before."""
        first, last = chunk[0]["last"], F.element_at(chunk, -1)["end"]
        return F.transform(F.array(F.substring(text, first + 1, last - first)), lambda part: F.array_join(F.transform(chunk, lambda s: F.concat(
            F.substring(part, s["last"] - first + 1, s["start"] - s["last"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))), ""))[0]

    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    linked = F.transform(F.arrays_zip(spans.alias("span"), F.slice(ends, 1, F.size(spans)).alias("last")), lambda p: F.struct(
        p["span"]["start"].alias("start"), p["span"]["end"].alias("end"), p["span"]["kind"].alias("kind"), p["last"].alias("last")))
    end = F.element_at(spans, -1)["end"]
    text = F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(chunks(linked), rewritten), ""), F.substring("text", end + 1, F.length("text")))).otherwise(text)
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.select(docs.columns)
