"""Disposition jobs over a folder of tables: failing sites and root cause of
out-of-limit bins, retest recovery, and the model-ready failing dies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortfloor.operators import disposition as D
from sortfloor.operators import registry as R
from sortfloor.operators import yields
from sortfloor.sources.tables import read_die_export, read_table


def failing_rows(export: DataFrame) -> DataFrame:
    return D.failing_dies(export)


def failing_site_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-limit tester sites of every wafer bin with their die counts."""
    return D.failing_site_list(yields.site_yield(read_die_export(spark, base_dir)),
                               read_table(spark, base_dir, "lot_stats"))


def root_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root cause of every review-candidate wafer bin."""
    export = read_die_export(spark, base_dir)
    stats = read_table(spark, base_dir, "lot_stats")
    cands = yields.review_candidates(yields.limit_offset(yields.wafer_yield(export), stats))
    sites = D.failing_site_list(yields.site_yield(export), stats)
    return D.root_cause(cands, stats, sites)


def observed_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed, retested and recovered dies per wafer and first-pass failing bin."""
    return D.observed_recovery(read_die_export(spark, base_dir))


def projected_good_dies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good dies per wafer and insertion once retest recoveries are added."""
    return D.projected_good_dies(read_die_export(spark, base_dir))


def failing_dies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready rows of first-run failing dies."""
    return D.failing_dies(read_die_export(spark, base_dir)).select(
        "lot", "wafer", "product_type", "testprgrev", "insertion", "x", "y", "site_no", "sbin_run1",
        *D.MEASUREMENTS)


def batch_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing-die measurements standardised by the batch's own statistics."""
    return D.batch_zscore(D.failing_dies(read_die_export(spark, base_dir)))


def resolve_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retest model key of each product and test-program revision."""
    failing = D.failing_dies(read_die_export(spark, base_dir))
    return R.resolve_model(failing, read_table(spark, base_dir, "model_registry"))


def align_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing-die measurements in the column order of their model's header."""
    failing = D.failing_dies(read_die_export(spark, base_dir))
    registry = read_table(spark, base_dir, "model_registry")
    return D.align_features(failing, R.resolve_model(failing, registry), R.headers(registry))


def latest_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest registry row of each non-pattern artefact."""
    return R.latest_models(read_table(spark, base_dir, "model_registry"))


def model_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered models per product and version, newest training first."""
    return R.model_history(read_table(spark, base_dir, "model_registry"))


def model_key_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product, version and artefact parts of each registry name."""
    return R.key_parts(read_table(spark, base_dir, "model_registry"))


def final_die_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final result of every die after all retests and insertions."""
    return D.final_dies(read_die_export(spark, base_dir))
