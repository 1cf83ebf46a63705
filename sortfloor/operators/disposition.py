"""Explaining out-of-limit bins: failing tester sites, root cause, observed
and projected retest recovery, and model-ready rows of failing dies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortfloor.functions.columns import measure_or_zero, parse_time, product_code
from sortfloor.operators import yields
from sortfloor.schemas import MEASUREMENTS

WAFER_BIN = ["product_type", "lot", "wafer", "insertion", "sbin"]
DIE = ["product_type", "lot", "wafer", "insertion", "x", "y"]


def join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating two nulls as the same value (a wafer without
    a number still meets its own sites, causes and counts)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def failing_site_list(site_rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Out-of-limit tester sites of each wafer bin as ``site2 8qty, site10 3qty``.

    ``site_rows`` are unrounded site yields.  Per wafer bin the list is
    bounded by the number of tester sites, so collecting it is safe.
    """
    with_limit = yields.attach_limit(site_rows, stats, "site")
    per_site = with_limit.groupBy(*WAFER_BIN, "site").agg(
        F.sum("qty").alias("qty"),
        F.max((F.col("limit") - F.col("yield") < 0).cast("int")).alias("fails"))
    failing = per_site.where((F.col("fails") == 1) & F.col("site").isNotNull())
    listed = failing.groupBy(*WAFER_BIN).agg(F.array_sort(F.collect_list(F.struct("site", "qty"))).alias("s"))
    return listed.select(
        *WAFER_BIN, F.size("s").cast("int").alias("sites"),
        F.array_join(F.transform("s", lambda e: F.format_string("site%d %dqty", e["site"], e["qty"])), ", ")
        .alias("site_list"))


def root_cause(candidates: DataFrame, stats: DataFrame, site_lists: DataFrame) -> DataFrame:
    """First match wins: pass bin -> ``NA``; no site baseline for the product,
    insertion and sbin -> ``new``; no failing site -> ``unknown``; else the
    failing site list.  All matches are exact; a null wafer matches the null
    wafer of the same lot."""
    known = stats.where(F.col("scope") == "site").select("product_type", "insertion", "sbin").distinct() \
        .withColumn("_known", F.lit(True))
    j = join_same(candidates.join(known, ["product_type", "insertion", "sbin"], "left"),
                  site_lists.select(*WAFER_BIN, "site_list"), WAFER_BIN)
    cause = (F.when(F.col("sbin") == 0, F.lit("NA"))
             .when(F.col("_known").isNull(), F.lit("new"))
             .when(F.col("site_list").isNull(), F.lit("unknown"))
             .otherwise(F.col("site_list")))
    return j.select(*WAFER_BIN, "pf", cause.alias("root_cause"))


def die_passes(export: DataFrame) -> DataFrame:
    """Per die (product, lot, wafer, insertion, x, y): whether it has a
    first-pass row, a first-pass pass, a retest row and a retest pass.

    Repeated probes of a die collapse in the partial aggregation before the
    shuffle, so a heavily re-probed lot does not load one task with raw rows.
    """
    rows = export.where(F.col("wafer").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
                        & F.col("sbin").isNotNull()).select(
        product_code("producttype").alias("product_type"), "lot", "wafer",
        F.col("measstep").alias("insertion"), "x", "y", "submeasstep", "sbin")
    first, retest, passed = F.col("submeasstep") == "A", F.col("submeasstep") == "B", F.col("sbin") == 0
    return rows.groupBy(*DIE).agg(
        F.max(first.cast("int")).alias("first"),
        F.max((first & passed).cast("int")).alias("first_good"),
        F.max(retest.cast("int")).alias("retested"),
        F.max((retest & passed).cast("int")).alias("retest_good"))


def observed_recovery(export: DataFrame) -> DataFrame:
    """Per wafer and first-pass failing bin: failed, retested and recovered dies."""
    rows = export.where(F.col("wafer").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
                        & (F.col("submeasstep") == "A") & (F.col("sbin") != 0)).select(
        product_code("producttype").alias("product_type"), "lot", "wafer",
        F.col("measstep").alias("insertion"), "x", "y", "sbin").distinct()
    dies = die_passes(export).select(*DIE, "retested", "retest_good")
    j = rows.join(dies, DIE, "left")
    return j.groupBy(*WAFER_BIN).agg(
        F.count(F.lit(1)).alias("failed"),
        F.coalesce(F.sum("retested"), F.lit(0)).cast("bigint").alias("retested"),
        F.coalesce(F.sum("retest_good"), F.lit(0)).cast("bigint").alias("recovered"))


def projected_good_dies(export: DataFrame) -> DataFrame:
    """Good dies per wafer and insertion after retest."""
    d = die_passes(export).where(F.col("first") == 1)
    recovered = ((F.col("first_good") == 0) & (F.col("retest_good") == 1)).cast("int")
    out = d.groupBy("product_type", "lot", "wafer", "insertion").agg(
        F.count(F.lit(1)).alias("dies"),
        F.sum("first_good").cast("bigint").alias("first_pass_good"),
        F.sum(recovered).cast("bigint").alias("recovered"))
    good = F.col("first_pass_good") + F.col("recovered")
    return out.select("product_type", "lot", "wafer", "insertion", "dies", "first_pass_good", "recovered",
                      good.alias("projected_good"), (good / F.col("dies")).alias("projected_yield"))


def failing_dies(export: DataFrame) -> DataFrame:
    """Model-ready first-run failures: unparsable or missing values become 0."""
    f = export.where(F.col("sbin").isNotNull() & (F.col("sbin") != 0))
    return f.select("lot", "wafer", product_code("producttype").alias("product_type"), "testprgrev",
                    F.col("measstep").alias("insertion"), "x", "y", "site_no", F.col("sbin").alias("sbin_run1"),
                    *[measure_or_zero(m).alias(m) for m in MEASUREMENTS])


def zscore(rows: DataFrame, columns: list[str], prefix: str = "z_") -> DataFrame:
    """(value - mean) / sample std of each column over all rows; 0 where the
    std is 0 or undefined.

    The statistics are one aggregate row, brought to the driver as scalars
    and applied as literals, so the rows are never funnelled through one
    window partition or joined against a broadcast.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    st = rows.agg(*aggs).first()
    out = []
    for c in columns:
        m, s = st[f"m_{c}"], st[f"s_{c}"]
        if m is None or s is None or s == 0 or s != s:
            out.append(F.lit(0.0).alias(prefix + c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(prefix + c))
    return rows.select(*[c for c in rows.columns if c not in columns], *out)


def batch_zscore(failing: DataFrame) -> DataFrame:
    keys = failing.select("lot", "wafer", "insertion", "x", "y", "site_no", "sbin_run1", *MEASUREMENTS)
    return zscore(keys, MEASUREMENTS)


def measurement_map(columns: list[str]) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[F.col(c) for c in columns]))


def align_features(failing: DataFrame, resolved: DataFrame, headers: DataFrame) -> DataFrame:
    """Each failing die's measurements in its model's header order; names the
    dies lack give 0; a key without a header gives null.

    ``resolved`` maps (product_type, testprgrev) to ``model_key`` and
    ``headers`` maps ``model_key`` to ``feature_columns``; both are one row
    per key and small next to the dies.
    """
    present = [c for c in MEASUREMENTS if c in failing.columns]
    j = failing.join(resolved.select("product_type", "testprgrev", "model_key"), ["product_type", "testprgrev"],
                     "left").join(headers, "model_key", "left")
    m = measurement_map(present)
    feats = F.when(F.col("feature_columns").isNotNull(), F.transform(
        "feature_columns", lambda h: F.coalesce(F.try_element_at(m, h), F.lit(0.0))))
    return j.select("lot", "wafer", "insertion", "x", "y", "sbin_run1", "model_key", feats.alias("features"))


def select_scope(rows: DataFrame, scope: str) -> DataFrame:
    """Rows of one scope ('lot', 'wafer' or 'site') of a stacked yield table."""
    return rows.where(F.col("scope") == scope)


def final_dies(export: DataFrame) -> DataFrame:
    """Every die's result after all retests and insertions.

    In each insertion the last test counts: the latest sub-step, then the
    latest begin, then the largest sbin.  A die is good if it passed all its
    insertions; else it has the sbin of the first insertion that it failed.
    Rows without a wafer, position or sbin are ignored."""
    placed = export.select(
        product_code("producttype").alias("product_type"), "lot", "wafer", "x", "y", "measstep", "sbin",
        F.struct("submeasstep", parse_time("begintimestamp").alias("begin"), "sbin").alias("test"),
    ).where("wafer is not null and x is not null and y is not null and sbin is not null")
    die = ["product_type", "lot", "wafer", "x", "y"]
    steps = placed.groupBy(*die, "measstep").agg(F.max("test")["sbin"].alias("last"), F.bool_or(F.col("sbin") != 0).alias("failed"))
    dies = steps.groupBy(*die).agg(
        F.count("*").cast("int").alias("insertions"), F.bool_and(F.col("last") == 0).alias("good"),
        F.min(F.when(F.col("last") != 0, F.struct("measstep", "last")))["last"].alias("first_failure"),
        F.bool_or("failed").alias("failed"))
    return dies.select(*die, "insertions", "good", F.coalesce("first_failure", F.lit(0)).alias("final_sbin"),
                       (F.col("good") & F.col("failed")).alias("recovered"))
