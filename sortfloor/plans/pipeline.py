"""One batch of exports from raw dies to the finished report.

1. history: dies that earlier loads hold are skipped;
2. yields: lot, wafer and site yields and offsets against the limits that
   the load before left;
3. limits: a new limit table from this load's yields, with the engineers'
   overrides carried forward;
4. report: every passing or out-of-limit wafer bin with its cause, the dies
   that a retest would recover and its defect pattern.

The rows of `lot_info`, `lot_data`, `lot_stats` and `lot_analysis` are committed
together (`sources.loads`), so a load that stops after any step can simply be
run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.operators import ingest, yields
from sortfloor.operators.classifiers import VoteModel
from sortfloor.plans.load import lot_data_rows, store_for, task_for
from sortfloor.plans.models import signature_model
from sortfloor.plans.report import load_report
from sortfloor.plans.retests import judged_dies
from sortfloor.schemas import LOT_ANALYSIS_SCHEMA, LOT_INFO_COLUMNS, LOT_INFO_SCHEMA, LOT_STATS_SCHEMA
from sortfloor.session import checkpointed
from sortfloor.sources.loads import Loads
from sortfloor.sources.tables import Store, read_die_export, read_table


def load(spark: SparkSession, export: DataFrame, store: Store, seed_history: DataFrame | None = None,
         seed_limits: DataFrame | None = None, judged: DataFrame | None = None, pattern_model: VoteModel | None = None,
         task: int | None = None, observed: bool = True) -> int | None:
    """Load `export`; returns the task id, or None when no die is new (nothing is written then).

    The seeds are history and limits from before the first load of the store.
    `judged` dies (`plans.retests.judged_dies`) and the pattern model fill in
    the report's recoveries and signatures; see `report.load_report` for `observed`.  With a `task` that is done
    already, that load is done again, from the tables as they were before it.
    """
    loads = Loads(store)
    history = loads.read("lot_info", LOT_INFO_SCHEMA, before=task).select(*LOT_INFO_COLUMNS)
    if seed_history is not None:
        history = history.unionByName(seed_history.select(*LOT_INFO_COLUMNS))
    task = task_for(history) if task is None else task
    prior = loads.read_newest("lot_stats", LOT_STATS_SCHEMA, before=task)
    if prior is None:
        prior = spark.createDataFrame([], LOT_STATS_SCHEMA) if seed_limits is None else seed_limits
    dies = ingest.uncovered_dies(export, history).transform(checkpointed)
    if dies.isEmpty():
        return None
    raw = dies.drop("product_type", "test_mode", "test_program", "begin_ts", "end_ts")
    run = loads.start(task)
    run.write(ingest.drop_empty_columns(dies), "new_dies")
    run.write(lot_data_rows(raw, prior, task), "lot_data")
    run.write(yields.rebuild_limits(yields.yield_rollup(raw, rounded=False), prior), "lot_stats")
    run.write(load_report(raw, prior, task, judged, pattern_model, observed), "lot_analysis")
    run.write(ingest.history_rows(dies, F.lit(task)), "lot_info")
    run.commit()
    return task


def load_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the folder's export in one job and return the load's report.

    Each call does the same load again, from the folder's own history and
    limits, and replaces what an earlier call stored."""
    export, history = read_die_export(spark, base_dir), read_table(spark, base_dir, "lot_info")
    store = Store(spark, store_for(spark, base_dir).path("loads"))
    task = load(spark, export, store, history, read_table(spark, base_dir, "lot_stats"), judged_dies(export),
                signature_model(spark, base_dir), task_for(history), observed=False)
    rows = Loads(store).read("lot_analysis", LOT_ANALYSIS_SCHEMA) if task else spark.createDataFrame([], LOT_ANALYSIS_SCHEMA)
    return rows.where(F.col("task_id") == task if task else F.lit(False)).select(
        "task_id", "product_type", "lot", "wafer", "insertion", "sbin", "yield", "offset", "pf", "root_cause", "retest",
        F.when(F.col("sbin") != 0, F.col("wafer_signature")).alias("wafer_signature"))
