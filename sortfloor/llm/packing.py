"""Packing documents into padded batches with the least padding.

A global histogram of lengths goes through dynamic programming, which chooses
the bucket boundaries that waste the fewest padding tokens.  Inside each
bucket, sequences form batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortfloor.llm.text import documents
from sortfloor.session import checkpoint_dir

#: The longest sequence; longer documents are cut into parts of this length.
MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65_536

#: What counts as a token: up to six characters of a word, or one character from
#: U+0800 on, as in scripts that put no spaces between words.
TOKEN = r"[^\x20\x09-\x0D\x{800}-\x{10FFFF}]{1,6}+|[\x{800}-\x{10FFFF}]"

#: Sequences that one task numbers within a bucket.
SHARD = 50_000


def best_boundaries(lengths: list[int], counts: list[int], buckets: int = BUCKETS) -> list[int]:
    """Upper ends of at most `buckets` buckets with the least total padding.

    `lengths` are distinct and ascending; the last one is always a boundary.
    """
    size = np.array(lengths, dtype=np.float64)
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(size * counts)])
    n = len(size)
    least = np.full(n + 1, np.inf)
    least[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        # Padding if the last bucket holds lengths i..j-1, for every j.
        found = [least[:j] + size[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j]) for j in range(1, n + 1)]
        cut = [0] + [int(f.argmin()) for f in found]
        least = np.array([0.0] + [f[c] for f, c in zip(found, cut[1:])])
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        if j:
            ends.append(lengths[j - 1])
            j = cut[j]
    return ends[::-1]


def token_count(text: Column) -> Column:
    """Estimated tokens of a text, and one end token."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)) + 1


def sequences(docs: DataFrame, n_tokens: Column, max_length: int = MAX_LENGTH) -> DataFrame:
    """`doc_id`, `part` and `length` of every sequence; a document has one for each `max_length` tokens begun."""
    counted = docs.select("doc_id", n_tokens.cast("long").alias("n"))
    parts = F.sequence(F.lit(0), F.ceil(F.col("n") / max_length).cast("int") - 1)
    return counted.select("doc_id", "n", F.explode(parts).alias("part")).select(
        "doc_id", "part", F.least(F.lit(max_length), F.col("n") - F.col("part") * max_length).cast("int").alias("length"))


def pack(lengths: DataFrame, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET, shard: int = SHARD) -> DataFrame:
    """Adds `padded_length` and `batch` to sequences of doc_id, part and length.

    A batch is numbered within its padded length and holds as many sequences
    as fit the token budget, at least one.  Each bucket has at most one batch
    that is not full.  Sequences are numbered in shards, so that no task holds
    a whole bucket; an empty table gives an empty result.
    """
    histogram = sorted((r["length"], r["count"]) for r in lengths.groupBy("length").count().collect())
    if not histogram:
        return lengths.select("*", F.lit(0).alias("padded_length"), F.lit(0).cast("long").alias("batch"))
    ends = best_boundaries([r[0] for r in histogram], [r[1] for r in histogram], buckets)
    padded = F.lit(ends[-1])
    for end in reversed(ends[:-1]):
        padded = F.when(F.col("length") <= end, end).otherwise(padded)
    shards = -(-sum(r[1] for r in histogram) // shard)
    dealt = lengths.select("*", padded.alias("padded_length"), F.pmod(F.xxhash64("doc_id", "part"), F.lit(shards)).alias("__shard"))
    sizes = dealt.groupBy("padded_length", "__shard").count()
    before = Window.partitionBy("padded_length").orderBy("__shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("padded_length", "__shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    place = F.row_number().over(Window.partitionBy("padded_length", "__shard").orderBy("doc_id", "part"))
    numbered = dealt.withColumn("__place", place).join(offsets, ["padded_length", "__shard"])
    rows = F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1))
    return numbered.select(*lengths.columns, "padded_length", F.floor((F.col("__offset") + F.col("__place") - 1) / rows).alias("batch"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Sequences of `docs` with their padded length and batch."""
    checkpoint_dir(docs.sparkSession)
    return pack(sequences(docs, token_count(F.col("text"))).checkpoint())


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batch that every document, or every part of a long one, is trained in.

    A null or empty text is a sequence of its end token alone.
    """
    return pack_documents(documents(spark, folder))
