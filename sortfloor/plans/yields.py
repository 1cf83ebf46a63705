"""Yield and limit jobs over a folder of tables.

Each function takes a session and the folder holding the tables
(``die_export.parquet``, ``lot_info.parquet``, ``lot_stats.parquet``)
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortfloor.operators import ingest, yields
from sortfloor.sources.tables import read_die_export, read_table


def lot_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bin quantity and yield per product, lot, insertion, sbin and hbin."""
    return yields.lot_yield(read_die_export(spark, base_dir))


def wafer_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bin quantity and yield per product, lot, wafer, insertion, sbin and hbin."""
    return yields.wafer_yield(read_die_export(spark, base_dir))


def site_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bin quantity and yield per product, lot, wafer, tester site, insertion, sbin and hbin."""
    return yields.site_yield(read_die_export(spark, base_dir))


def yield_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lot, wafer and site yields in one table with an explicit scope."""
    return yields.yield_rollup(read_die_export(spark, base_dir))


def baseline_eligible(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wafer yield rows allowed into a new baseline."""
    return yields.baseline_eligible(yields.wafer_yield(read_die_export(spark, base_dir)))


def baseline_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of bin yield across lots, wafer numbers and site numbers."""
    return yields.baseline_stats(yields.yield_rollup(read_die_export(spark, base_dir), rounded=False))


def upper_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recomputed default, floored and effective limits of the stored limit table."""
    return yields.upper_limits(read_table(spark, base_dir, "lot_stats"))


def limit_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every wafer bin yield with its limit and offset (negative = out of limit)."""
    return yields.limit_offset(yields.wafer_yield(read_die_export(spark, base_dir)),
                               read_table(spark, base_dir, "lot_stats"))


def review_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass bins and out-of-limit bins with a pass/fail verdict."""
    return yields.review_candidates(limit_offset(spark, base_dir))


def out_of_limit_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-limit wafer bins of the dies the load history does not yet cover,
    against the stored (prior) limits."""
    export = read_die_export(spark, base_dir)
    new = ingest.uncovered_dies(export, read_table(spark, base_dir, "lot_info"))
    wafer_rows = yields.wafer_yield(new.drop("product_type"))
    offsets = yields.limit_offset(wafer_rows, read_table(spark, base_dir, "lot_stats"))
    return yields.out_of_limit(offsets)


def attach_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lot yields labelled with the products the load history records."""
    return yields.attach_product(yields.lot_yield(read_die_export(spark, base_dir)),
                                 read_table(spark, base_dir, "lot_info"))


def restrict_to_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wafer yields of the lots and products of the newest load task."""
    batch = ingest.latest_task(read_table(spark, base_dir, "lot_info"))
    return yields.restrict_to_batch(yields.wafer_yield(read_die_export(spark, base_dir)), batch)
