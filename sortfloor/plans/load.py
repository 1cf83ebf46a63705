"""Load jobs: typing and validating an export, skipping dies the history
already holds, and appending the history, yield and limit tables.

The stored tables live under a :class:`~sortfloor.sources.tables.Store`.
The jobs of a load run in order -- history rows last, as the commit marker
of a task -- and every write is idempotent per task: rerunning a task
replaces its own partitions.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.operators import ingest, yields
from sortfloor.functions.columns import product_code, round5
from sortfloor.schemas import LOT_INFO_COLUMNS
from sortfloor.session import checkpointed, storage_root
from sortfloor.sources.tables import Store, read_die_export, read_mixed_exports, read_table

STORED_TABLES = ["die_export", "lot_info", "lot_stats", "model_registry", "wafer_maps", "retest_samples",
                 "stdf_files"]

LOT_DATA_COLUMNS = ["task_id", "scope", "product_type", "lot", "wafer", "site", "insertion", "sbin", "hbin",
                    "qty", "yield", "offset"]


def store_for(spark: SparkSession, base_dir: str) -> Store:
    """The store that holds what jobs over ``base_dir`` write; a local
    folder reached through a link shares the store of its target."""
    key = base_dir if "://" in base_dir else os.path.realpath(base_dir)
    tag = re.sub(r"[^A-Za-z0-9.]+", "_", key.rstrip("/").split("/")[-1])
    digest = hashlib.sha1(key.encode()).hexdigest()[:8]
    return Store(spark, f"{storage_root(spark)}/{tag}-{digest}")


def model_store(spark: SparkSession) -> Store:
    """The store of the model registry, shared by all table folders: a
    model is found by the fingerprint of its training set, so folders with
    the same training data share it."""
    return Store(spark, f"{storage_root(spark)}/registry")


# ---------------------------------------------------------------- queries ---

def clean_dies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed die records of every export row."""
    return ingest.clean_dies(read_die_export(spark, base_dir))


def drop_empty_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null count of every export column and whether a load keeps it."""
    return ingest.column_profile(read_table(spark, base_dir, "die_export"))


def new_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows the load history does not cover."""
    return ingest.new_records(read_die_export(spark, base_dir), read_table(spark, base_dir, "lot_info"))


def next_task_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id of the next load task."""
    return ingest.next_task_id(read_table(spark, base_dir, "lot_info"))


def lot_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export summarised per product, lot, test mode and program."""
    return ingest.lot_summary(read_die_export(spark, base_dir))


def latest_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows of the newest task."""
    return ingest.latest_task(read_table(spark, base_dir, "lot_info"))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and largest first-column value of each stored table."""
    return ingest.table_profile({t: read_table(spark, base_dir, t) for t in STORED_TABLES})


def die_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows that cannot enter yield or map work, with the reason.

    They are written to the store's ``die_quarantine`` table and the other
    rows, unchanged, to ``accepted_dies``; both are replaced per run."""
    store = store_for(spark, base_dir)
    passed, held = ingest.split_quarantine(read_die_export(spark, base_dir))
    store.replace(passed, "accepted_dies")
    store.replace(held, "die_quarantine")
    return store.read("die_quarantine")


def mixed_dies(store: Store, paths: list[str]) -> DataFrame:
    """Die records of text exports whose measurements are not known beforehand.

    The measurements that each file brought are listed in the store's table
    ``export_measurements``."""
    rows, brought = read_mixed_exports(store.spark, paths)
    listed = [(path, name) for path, names in brought.items() for name in names]
    store.replace(store.spark.createDataFrame(listed, "path string, measurement string"), "export_measurements")
    numbers = [F.col(c).try_cast("int").alias(c) for c in ("site_no", "x", "y", "sbin", "hbin")]
    return rows.select(
        "lot", "wafer", product_code("producttype").alias("product_type"), F.col("measstep").alias("insertion"), "submeasstep",
        "testprgname", "testprgrev", "begintimestamp", "endtimestamp", *numbers, "measurements")


# ------------------------------------------------------------- load jobs ---

def task_for(history: DataFrame) -> int:
    """The next task id, as a driver-side scalar (one aggregate row)."""
    return int(ingest.next_task_id(history).first()["task_id"])


def load_history(store: Store, export: DataFrame, history: DataFrame, task_id: int) -> DataFrame | None:
    """Write the task's new dies, then its history rows; returns the history
    rows, or None when no die is new (nothing is written then)."""
    dies = checkpointed(ingest.uncovered_dies(export, history).withColumn("task_id", F.lit(task_id).cast("bigint")))
    if dies.isEmpty():
        return None
    store.write_task_partition(ingest.drop_empty_columns(dies), "new_dies")
    rows = ingest.history_rows(dies, F.lit(task_id))
    store.write_task_partition(rows, "lot_info")
    return store.read_task("lot_info", task_id, rows.schema)


def lot_info_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the export against the history: new dies are written as the task's
    new-die table and one summary row per product, lot, test mode and program
    is appended to lot_info.  Returns the appended rows (empty when no die is
    new)."""
    export = read_die_export(spark, base_dir)
    history = read_table(spark, base_dir, "lot_info")
    task = task_for(history)
    rows = load_history(store_for(spark, base_dir), export, history, task)
    if rows is None:
        return spark.createDataFrame([], history.select(*LOT_INFO_COLUMNS).schema)
    return rows


def lot_data_rows(new_dies: DataFrame, stats: DataFrame, task_id) -> DataFrame:
    """lot_data rows of one task: rounded yields and offsets of each scope."""
    r = yields.rollup_offsets(new_dies, stats)
    return r.select(F.lit(task_id).cast("bigint").alias("task_id"), "scope", "product_type", "lot", "wafer",
                    "site", "insertion", "sbin", "hbin", "qty", round5("yield").alias("yield"),
                    round5("offset").alias("offset"))


def lot_data_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yields and offsets of the new dies per lot, wafer and site, appended to
    lot_data under the task id (a rerun replaces the task's rows)."""
    export = read_die_export(spark, base_dir)
    history = read_table(spark, base_dir, "lot_info")
    task = task_for(history)
    new = ingest.uncovered_dies(export, history).drop("product_type")
    rows = lot_data_rows(new, read_table(spark, base_dir, "lot_stats"), task)
    store = store_for(spark, base_dir)
    store.write_task_partition(rows, "lot_data")
    return store.read_task("lot_data", task, rows.schema)


def lot_stats_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the limit table from this load's unrounded yields, carry the
    engineer overrides forward, and replace lot_stats as a whole."""
    export = read_die_export(spark, base_dir)
    history = read_table(spark, base_dir, "lot_info")
    prior = read_table(spark, base_dir, "lot_stats")
    new = ingest.uncovered_dies(export, history).drop("product_type")
    rebuilt = yields.rebuild_limits(yields.yield_rollup(new, rounded=False), prior)
    store = store_for(spark, base_dir)
    store.replace(rebuilt, "lot_stats")
    return store.read("lot_stats")
