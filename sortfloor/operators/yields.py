"""Bin yields per lot, wafer and tester site, and the limits they are held to.

Dies are counted once, at the finest grain (site, sbin, hbin); lot and wafer
counts are sums of those counts.  The count table is orders of magnitude
smaller than the die table, so the per-parent shares are windows over small
data, and a hot lot never reaches a single task as raw rows: the partial
aggregation before the shuffle collapses it to its bin counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortfloor.functions.columns import product_code, round5

SCOPES = ("lot", "wafer", "site")
# Columns that identify a scope group besides product and insertion.
SCOPE_KEYS = {"lot": ["lot"], "wafer": ["lot", "wafer"], "site": ["lot", "wafer", "site"]}
# Sigma multiplier and limit floor of each scope.
SIGMA = {"lot": 6, "wafer": 6, "site": 7}
FLOOR = {"lot": 0.01, "wafer": 0.01, "site": 0.15}


def die_keys(dies: DataFrame, *others: str) -> DataFrame:
    """The yield keys of raw export rows (product code, insertion, site), and other columns."""
    return dies.select(*others, product_code("producttype").alias("product_type"), "lot", "wafer",
                       F.col("site_no").alias("site"), F.col("measstep").alias("insertion"), "sbin", "hbin")


def site_counts(dies: DataFrame) -> DataFrame:
    """Dies per product, lot, wafer, site, insertion, sbin and hbin."""
    return die_keys(dies).groupBy("product_type", "lot", "wafer", "site", "insertion", "sbin", "hbin").agg(
        F.count(F.lit(1)).alias("qty"))


def _with_yield(counts: DataFrame, parent: list[str]) -> DataFrame:
    """yield = dies of the sbin over all hbins / dies of the parent group."""
    by_parent = Window.partitionBy(*parent)
    by_bin = Window.partitionBy(*parent, "sbin")
    return counts.withColumn("yield", F.sum("qty").over(by_bin) / F.sum("qty").over(by_parent))


def scope_yield(dies: DataFrame, scope: str) -> DataFrame:
    """Unrounded bin yield of one scope, straight from die rows."""
    keys = ["product_type", *SCOPE_KEYS[scope], "insertion"]
    counts = die_keys(dies).groupBy(*keys, "sbin", "hbin").agg(F.count(F.lit(1)).alias("qty"))
    return _with_yield(counts, keys).select(*keys, "sbin", "hbin", "qty", "yield")


def lot_yield(dies: DataFrame) -> DataFrame:
    return scope_yield(dies, "lot")


def wafer_yield(dies: DataFrame) -> DataFrame:
    return scope_yield(dies, "wafer")


def site_yield(dies: DataFrame) -> DataFrame:
    return scope_yield(dies, "site")


def yield_rollup(dies: DataFrame, rounded: bool = True) -> DataFrame:
    """Lot, wafer and site yields stacked with an explicit ``scope``.

    One aggregation at site grain, then grouping sets over the small count
    table.
    """
    return roll_up(site_counts(dies), rounded)


def roll_up(counts: DataFrame, rounded: bool = True) -> DataFrame:
    """Yields of all scopes from the counts of ``site_counts``;
    ``grouping`` tells a rolled-up null from a null in the data."""
    keys = ["product_type", "lot", "wafer", "site", "insertion", "sbin", "hbin"]
    sets = [
        [F.col("product_type"), F.col("lot"), F.col("insertion"), F.col("sbin"), F.col("hbin")],
        [F.col("product_type"), F.col("lot"), F.col("wafer"), F.col("insertion"), F.col("sbin"), F.col("hbin")],
        [F.col(k) for k in keys],
    ]
    rolled = counts.groupingSets(sets, *[F.col(k) for k in keys]).agg(
        F.sum("qty").alias("qty"), F.grouping("wafer").alias("_gw"), F.grouping("site").alias("_gs"))
    rolled = rolled.withColumn(
        "scope", F.when(F.col("_gw") == 1, "lot").when(F.col("_gs") == 1, "wafer").otherwise("site"))
    parent = ["scope", "product_type", "lot", "wafer", "site", "insertion"]
    out = _with_yield(rolled, parent)
    if rounded:
        out = out.withColumn("yield", round5("yield"))
    return out.select("scope", *keys, F.col("qty").cast("bigint"), "yield")


def baseline_eligible(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Rows that may enter a baseline.

    The default keeps failing bins and pass bins outside the (0.2, 0.6)
    band: ``(sbin = 0 and yield >= 0.6) or sbin <> 0 or yield <= 0.2``.
    ``strict`` keeps only pass bins at or above 0.6 and failing bins at or
    below 0.2.
    """
    s, y = F.col("sbin"), F.col("yield")
    if strict:
        keep = ((s == 0) & (y >= 0.6)) | ((s != 0) & (y <= 0.2))
    else:
        keep = ((s == 0) & (y >= 0.6)) | (s != 0) | (y <= 0.2)
    return rows.where(F.coalesce(keep, F.lit(False)))


def unit_column(scope: Column) -> Column:
    """The pooling unit of a scope: lot, wafer text or site number."""
    return F.when(scope == "lot", F.col("lot")).when(scope == "wafer", F.col("wafer")).otherwise(
        F.col("site").cast("string"))


def baseline_stats(rollup: DataFrame) -> DataFrame:
    """Mean of unit means and their sample std per scope, product, insertion
    and sbin; one unit gives std 0.  ``rollup`` holds unrounded yields."""
    unit = rollup.withColumn("_unit", unit_column(F.col("scope"))).withColumn(
        "_unit_null", F.col("_unit").isNull())
    per_unit = unit.groupBy("scope", "product_type", "insertion", "sbin", "_unit", "_unit_null").agg(
        F.avg("yield").alias("unit_mean"))
    return per_unit.groupBy("scope", "product_type", "insertion", "sbin").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg("unit_mean").alias("mean"),
        F.coalesce(F.stddev_samp("unit_mean"), F.lit(0.0)).alias("std"),
    ).select("scope", "product_type", "insertion", "sbin", F.col("units").cast("bigint"), "mean", "std")


def _by_scope(scope: Column, values: dict) -> Column:
    expr = None
    for name, v in values.items():
        expr = F.when(scope == name, F.lit(v)) if expr is None else expr.when(scope == name, F.lit(v))
    return expr


def sigma_of(scope: Column) -> Column:
    return _by_scope(scope, SIGMA)


def floor_of(scope: Column) -> Column:
    return _by_scope(scope, FLOOR)


def default_upper_bound(mean: Column, std: Column, scope: Column) -> Column:
    """mean + (mean * 0.01 + std * k), k = 6 for lot and wafer, 7 for site."""
    return mean + (mean * F.lit(0.01) + std * sigma_of(scope))


def formula_text(scope: Column) -> Column:
    return F.format_string("mean + (mean * 0.01 + std * %d)", sigma_of(scope))


def upper_limits(stats: DataFrame) -> DataFrame:
    """Recompute the limits of every stored limit row."""
    scope = F.col("scope")
    default = default_upper_bound(F.col("mean"), F.col("std"), scope)
    floored = F.greatest(default, floor_of(scope))
    return stats.select(
        "product_type", "scope", "insertion", "sbin",
        round5(default).alias("default_ub"), round5(floored).alias("min_ub"),
        round5(F.coalesce(F.col("custom_ub"), floored)).alias("limit"),
        (round5(floored) == round5(F.col("min_ub"))).alias("stored_matches"),
    )


def limits_of(stats: DataFrame, scope: str | None = None) -> DataFrame:
    """Effective limit per product, scope, insertion and sbin:
    the engineer's override, else the floored default."""
    s = stats if scope is None else stats.where(F.col("scope") == scope)
    return s.select("product_type", "scope", "insertion", "sbin",
                    F.coalesce("custom_ub", "min_ub").alias("limit")).dropDuplicates(
        ["product_type", "scope", "insertion", "sbin"])


def attach_limit(rows: DataFrame, stats: DataFrame, scope: str | None = None) -> DataFrame:
    """Left join of yield rows to their limits; a bin without a stored limit
    gets the scope's floor (0.01 lot and wafer, 0.15 site).  ``rows`` carries
    ``scope`` unless one is given."""
    lim = limits_of(stats, scope)
    keys = ["product_type", "insertion", "sbin"]
    if scope is not None:
        lim = lim.drop("scope")
        joined = rows.join(lim, keys, "left")
        return joined.withColumn("limit", F.coalesce(F.col("limit"), F.lit(FLOOR[scope])))
    joined = rows.join(lim, [*keys, "scope"], "left")
    return joined.withColumn("limit", F.coalesce(F.col("limit"), floor_of(F.col("scope"))))


def limit_offset(wafer_rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Wafer bin yields with their limit and ``offset = limit - yield``."""
    j = attach_limit(wafer_rows, stats, "wafer")
    return j.select("product_type", "lot", "wafer", "insertion", "sbin", "hbin", "qty",
                    round5("yield").alias("yield"), "limit",
                    round5(F.col("limit") - F.col("yield")).alias("offset"))


def pass_fail(offset: Column) -> Column:
    return F.when(round5(offset) < 0, F.lit("fail")).otherwise(F.lit("pass"))


def review_candidates(offsets: DataFrame) -> DataFrame:
    """Pass bins and out-of-limit bins, one row per wafer bin, with pass/fail."""
    keep = offsets.where((F.col("sbin") == 0) | (F.col("offset") < 0))
    return keep.select("product_type", "lot", "wafer", "insertion", "sbin", "yield", "offset").distinct() \
        .withColumn("pf", pass_fail(F.col("offset")))


def out_of_limit(offsets: DataFrame) -> DataFrame:
    """Wafer bins whose rounded offset is below 0, hbin collapsed."""
    return offsets.where(F.col("offset") < 0).select(
        "product_type", "lot", "wafer", "insertion", "sbin", "yield", "limit", "offset").distinct()


def attach_product(lot_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Lot yields joined to the products the history records for the same
    lot and insertion; the history side is made distinct first so repeated
    history rows never multiply yield rows."""
    info = history.select("lot", F.substring("test_mode", 1, 2).alias("insertion"),
                          F.col("product_type").alias("info_product")).distinct()
    return lot_rows.drop("product_type").join(info, ["lot", "insertion"], "left").select(
        "lot", "insertion", "sbin", "hbin", "qty", "yield", "info_product")


def restrict_to_batch(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows whose lot and product each occur in the batch (two semi joins)."""
    lots = batch.select("lot").distinct()
    products = batch.select("product_type").distinct()
    return rows.join(lots, "lot", "left_semi").join(products, "product_type", "left_semi")


def rollup_offsets(dies: DataFrame, stats: DataFrame) -> DataFrame:
    """Unrounded lot, wafer and site yields of ``dies`` with each scope's limit
    and offset; ``stats`` is the limit table in force before this load."""
    roll = yield_rollup(dies, rounded=False)
    with_limit = attach_limit(roll, stats)
    return with_limit.withColumn("offset", F.col("limit") - F.col("yield"))


def rebuild_limits(rollup: DataFrame, prior: DataFrame | None, family: str = "A1G") -> DataFrame:
    """A new limit table from unrounded scope yields.

    Eligible rows only, mean and spread of unit means, 6 or 7 sigma plus 1 %
    of the mean, raised to the scope floor.  Engineer overrides of the prior
    table are carried forward on the same key.
    """
    stats = baseline_stats(baseline_eligible(rollup))
    scope = F.col("scope")
    default = default_upper_bound(F.col("mean"), F.col("std"), scope)
    out = stats.withColumns({
        "family": F.lit(family),
        "default_ub_formula": formula_text(scope),
        "default_ub": default,
        "min_ub": F.greatest(default, floor_of(scope)),
    })
    keys = ["product_type", "scope", "insertion", "sbin"]
    if prior is not None:
        overrides = prior.where(F.col("custom_ub").isNotNull()).groupBy(*keys).agg(
            F.max("custom_ub").alias("custom_ub"))
        out = out.join(overrides, keys, "left")
    else:
        out = out.withColumn("custom_ub", F.lit(None).cast("double"))
    return out.select(
        "family", "product_type", "scope", "insertion", "sbin",
        round5("mean").alias("mean"), round5("std").alias("std"), "default_ub_formula",
        round5("default_ub").alias("default_ub"), round5("min_ub").alias("min_ub"),
        round5("custom_ub").alias("custom_ub"))
