"""Reproducible stratified splits and folds.

Rows are ordered within their label by a seeded hash of their key, which
is independent of partitioning.  A label's rank is computed without putting
the whole label in one task: rows are first cut into hash-range buckets,
each bucket is ranked on its own, and bucket offsets (a table of at most
labels x buckets rows) are added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def seeded_key(keys: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def bounded_sample(df: DataFrame, keys: list[str], limit: int, seed: int = 42) -> DataFrame:
    """About ``limit`` rows, chosen by a seeded hash of their key; all rows if there are no more."""
    n = df.count()
    if n <= limit:
        return df
    steps = 1 << 30
    return df.where(F.pmod(seeded_key(keys, seed), F.lit(steps)) < steps * limit // n)


def stratified_rank(df: DataFrame, label: str, keys: list[str], seed: int = 42,
                    buckets: int = BUCKETS) -> DataFrame:
    """Add ``_rank`` (1-based position within the label in seeded hash
    order, ties by key) and ``_n`` (rows of the label)."""
    h = seeded_key(keys, seed)
    # The top bits of the hash give ordered buckets: bucket order agrees
    # with hash order, so offsets plus in-bucket rank give the full rank.
    shift = 64 - (buckets - 1).bit_length()
    d = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h").bitwiseXOR(F.lit(-(2 ** 63))), shift))
    counts = d.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0))) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(label))).drop("_c")
    inner = Window.partitionBy(label, "_b").orderBy("_h", *keys)
    ranked = d.withColumn("_r", F.row_number().over(inner))
    out = ranked.join(offsets, [label, "_b"])
    return out.withColumn("_rank", F.col("_off") + F.col("_r")).drop("_h", "_b", "_r", "_off")


def stratified_split(df: DataFrame, label: str, keys: list[str], seed: int = 42,
                     test_share: float = 0.2, buckets: int = BUCKETS) -> DataFrame:
    """Add ``split``: within each label, floor(test_share * n + 0.5) rows
    (in seeded order) are 'test', the rest 'train'."""
    r = stratified_rank(df, label, keys, seed, buckets)
    n_test = F.floor(F.lit(test_share) * F.col("_n") + F.lit(0.5))
    return r.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train")).drop("_rank", "_n")


def assign_folds(df: DataFrame, label: str, keys: list[str], folds: int = 5, seed: int = 42,
                 buckets: int = BUCKETS) -> DataFrame:
    """Add ``fold``: rows of each label dealt round-robin to folds in seeded
    order, so fold sizes within a label differ by at most one."""
    r = stratified_rank(df, label, keys, seed, buckets)
    return r.withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int")).drop("_rank", "_n")
