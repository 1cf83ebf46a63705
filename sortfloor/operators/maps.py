"""Wafer maps and their region densities, as Spark SQL expressions.

A map is a row ``(n_rows, n_cols, cells)`` with ``cells`` row-major.  Maps
are built from die positions in one grouped pass and filled in one linear
pass over the sorted cell indexes, so no per-cell rows are ever exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortfloor.operators import image as I

MAP_KEY = ["lot", "wafer", "sbin"]


def wafer_extent(export: DataFrame) -> DataFrame:
    """Bounding box and distinct die positions of every lot and wafer."""
    pos = export.where(F.col("wafer").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()) \
        .select("lot", "wafer", "x", "y").distinct()
    e = pos.groupBy("lot", "wafer").agg(
        F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y"),
        F.count(F.lit(1)).alias("dies"))
    return e.select("lot", "wafer", "min_x", "max_x", "min_y", "max_y",
                    (F.col("max_y") - F.col("min_y") + 1).cast("int").alias("n_rows"),
                    (F.col("max_x") - F.col("min_x") + 1).cast("int").alias("n_cols"),
                    F.col("dies").cast("bigint"))


def scatter(indexes: Column, size: Column, value: Column) -> Column:
    """A dense tinyint array of ``size`` cells holding ``value`` at the sorted,
    distinct ``indexes`` and 0 elsewhere, built in one pass: each index
    contributes the zeros since the previous index and then its value."""
    prev = F.concat(F.array(F.lit(-1)), F.slice(indexes, 1, F.greatest(F.size(indexes) - 1, F.lit(0))))
    zero = F.lit(0).cast("tinyint")
    v = value.cast("tinyint")
    body = F.flatten(F.zip_with(indexes, prev, lambda i, p: F.concat(F.array_repeat(zero, i - p - 1), F.array(v))))
    last = F.coalesce(F.element_at(indexes, -1), F.lit(-1))
    return F.concat(body, F.array_repeat(zero, size - last - 1))


def die_cells(export: DataFrame, extent: DataFrame) -> DataFrame:
    """Distinct (lot, wafer, sbin, cell index) of dies with a position and a bin."""
    pos = export.where(F.col("wafer").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
                       & F.col("sbin").isNotNull()).select("lot", "wafer", "sbin", "x", "y").distinct()
    j = pos.join(extent.select("lot", "wafer", "min_x", "min_y", "n_rows", "n_cols"), ["lot", "wafer"])
    return j.select(*MAP_KEY, "n_rows", "n_cols",
                    ((F.col("y") - F.col("min_y")) * F.col("n_cols") + (F.col("x") - F.col("min_x"))).alias("idx"))


def wafer_map(export: DataFrame, failing_only: bool = False, binary: bool = False) -> DataFrame:
    """One map per lot, wafer and sbin over all insertions: 1 where a die of
    the pass bin lies, 2 where a die of a failing bin lies (1 when ``binary``).
    Map sizes are bounded by the wafer's die grid, so collecting a map's
    cell indexes stays within one bounded row."""
    cells = die_cells(export, wafer_extent(export))
    if failing_only:
        cells = cells.where(F.col("sbin") != 0)
    g = cells.groupBy(*MAP_KEY, "n_rows", "n_cols").agg(F.array_sort(F.collect_set("idx")).alias("idx"))
    value = F.lit(1) if binary else F.when(F.col("sbin") == 0, F.lit(1)).otherwise(F.lit(2))
    return g.select(*MAP_KEY, "n_rows", "n_cols",
                    scatter(F.col("idx"), F.col("n_rows") * F.col("n_cols"), value).alias("cells"))


def failure_mask(export: DataFrame) -> DataFrame:
    """Binary failure maps of every lot, wafer and failing sbin."""
    return wafer_map(export, failing_only=True, binary=True)


def grid_density(masks: DataFrame) -> DataFrame:
    """Percent of failing cells in 4 border bands and 9 inner blocks; maps
    under 5 rows or columns get null."""
    return masks.select(*MAP_KEY, I.grid_density_udf(*I.map_args()).alias("density"))


# ---------------------------------------------------- labelled square maps ---

def spread(maps: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition map rows into the session's shuffle partition count.

    Per-map feature stages are CPU-bound while map rows are small, so
    byte-based partition coalescing would put them all in one task.  An
    explicit partition count keeps them spread over the cluster; a later
    grouping on the same keys reuses this partitioning.
    """
    n = int(maps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return maps.repartition(n, *keys)


def square_maps(maps: DataFrame) -> DataFrame:
    """One row per map_id among square maps whose cell count fits."""
    ok = (F.col("n_rows") == F.col("n_cols")) & (F.size("cells") == F.col("n_rows") * F.col("n_cols"))
    return spread(maps.where(ok), "map_id").dropDuplicates(["map_id"])


def valid_maps(maps: DataFrame) -> DataFrame:
    """One row per map_id among maps whose cell count fits their shape."""
    return spread(maps.where(F.size("cells") == F.col("n_rows") * F.col("n_cols")), "map_id") \
        .dropDuplicates(["map_id"])


def disc_fail_share(maps: DataFrame) -> DataFrame:
    """Cells inside the wafer disc and the share of them failing."""
    d = maps.select("map_id", I.disc_udf(*I.map_args()).alias("_d"))
    disc, fail = F.col("_d.disc_cells"), F.col("_d.failing")
    return d.select("map_id", disc.alias("disc_cells"), fail.alias("failing"),
                    F.when(disc > 0, fail / disc).otherwise(F.lit(0.0)).alias("share"))


def radial_density(maps: DataFrame) -> DataFrame:
    """Failing share in five nested discs around the centre."""
    d = maps.select("map_id", I.polar_density_udf(*I.map_args()).alias("_d"))
    return d.select("map_id", F.slice("_d", 2, 5).alias("density"))


def sector_density(maps: DataFrame) -> DataFrame:
    """Failing share in eight 45-degree sectors around the centre."""
    d = maps.select("map_id", I.polar_density_udf(*I.map_args()).alias("_d"))
    return d.select("map_id", F.slice("_d", 7, 8).alias("density"))
