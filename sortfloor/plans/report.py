"""The disposition report of the newest load.

For the dies a load adds (those the history does not cover yet), every wafer
bin that passes or is beyond its prior limit gets a report row:

* ``pf``: pass/fail of the rounded offset against the prior wafer limit;
* ``root_cause``: ``NA`` for the pass bin, ``new`` when the prior limit
  table has no site limit for the bin, ``unknown`` when no tester site is out
  of its site limit, else the failing sites with their die counts;
* ``retest``: for a failing bin, the first-pass failing dies that a retest
  recovers: those that did pass when retested and, of the dies not retested
  yet, those that the retest model of their product and program revision
  expects to pass.  For the pass bin of a wafer with failing rows: its
  first-pass good dies plus the counts of those rows;
* ``retest_observed``: for a failing bin, the dies that did pass when
  retested (null on the pass bin);
* ``wafer_signature``: the defect pattern the grid pattern model assigns to
  the bin's failure map ('' for the pass bin, null for maps too small).

Rows are appended to ``lot_analysis`` under the load's task id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortfloor.operators import disposition as D
from sortfloor.operators import ingest, yields
from sortfloor.operators.classifiers import VoteModel
from sortfloor.plans import retests
from sortfloor.plans.load import store_for, task_for
from sortfloor.plans.models import signature_model, wafer_signatures_of
from sortfloor.session import checkpointed
from sortfloor.sources.tables import read_die_export, read_table

REPORT_COLUMNS = ["task_id", "product_type", "lot", "wafer", "sbin", "insertion", "yield", "offset", "pf",
                  "root_cause", "retest", "retest_observed", "wafer_signature"]


def report_rows(new_dies: DataFrame, prior_stats: DataFrame, signatures: DataFrame | None, task_id: int,
                recoverable: DataFrame | None = None) -> DataFrame:
    """Report rows of one load; ``new_dies`` are raw export rows.

    ``recoverable`` (product_type, lot, wafer, insertion, sbin, recoverable)
    replaces the observed retest recoveries with predicted ones when a retest
    model for the dies' measurements is available.  A pass row of a wafer with
    failing rows gets its first-pass good dies plus the retest counts of those
    rows, over all insertions."""
    wafer_rows = yields.wafer_yield(new_dies)
    cands = yields.review_candidates(yields.limit_offset(wafer_rows, prior_stats))
    sites = D.failing_site_list(yields.site_yield(new_dies), prior_stats)
    causes = D.root_cause(cands, prior_stats, sites).select(*D.WAFER_BIN, "root_cause")
    observed = D.observed_recovery(new_dies).select(*D.WAFER_BIN, F.col("recovered").alias("_obs"))
    rec = observed.withColumnRenamed("_obs", "_rec") if recoverable is None else recoverable.select(
        *D.WAFER_BIN, F.col("recoverable").alias("_rec"))
    wafer = ["product_type", "lot", "wafer"]
    passed = D.projected_good_dies(new_dies).groupBy(*wafer).agg(F.sum("first_pass_good").alias("_passed"))
    j = D.join_same(cands, causes, D.WAFER_BIN)
    j = D.join_same(j, rec, D.WAFER_BIN)
    j = D.join_same(j, observed, D.WAFER_BIN)
    j = D.join_same(j, passed, wafer)
    rescued = F.sum(F.when(F.col("sbin") != 0, F.coalesce("_rec", F.lit(0))).otherwise(0)).over(Window.partitionBy(*wafer))
    fails = F.bool_or(F.col("pf") == "fail").over(Window.partitionBy(*wafer))
    retest = F.when(F.col("sbin") != 0, F.coalesce("_rec", F.lit(0))).when(fails, F.coalesce("_passed", F.lit(0)) + rescued)
    j = j.withColumn("retest", retest.cast("bigint")).withColumn(
        "retest_observed", F.when(F.col("sbin") != 0, F.coalesce(F.col("_obs"), F.lit(0))).cast("bigint"))
    if signatures is not None:
        j = D.join_same(j, signatures.select("lot", "wafer", "sbin", "signature"), ["lot", "wafer", "sbin"])
    else:
        j = j.withColumn("signature", F.lit(None).cast("string"))
    sig = F.when(F.col("sbin") == 0, F.lit("")).otherwise(F.col("signature"))
    return j.select(F.lit(task_id).cast("bigint").alias("task_id"), "product_type", "lot", "wafer", "sbin",
                    "insertion", "yield", "offset", "pf", "root_cause", "retest", "retest_observed",
                    sig.alias("wafer_signature"))


def recoverable_dies(judged: DataFrame, new_dies: DataFrame, observed: bool = True) -> DataFrame:
    """Dies of ``new_dies`` per wafer, insertion and first-run bin that a retest puts in the pass bin.

    ``judged`` are rows of ``plans.retests.judged_runs``.  With ``observed``, dies
    that were retested count by their result, else every die counts by its prediction.
    """
    second = F.coalesce("label", "predicted_sbin_run2") if observed else F.col("predicted_sbin_run2")
    keys = [*retests.DIE, "sbin_run1"]
    new = D.failing_dies(new_dies.where(F.col("submeasstep") == "A")).select(*keys).distinct()
    dies = judged.where(second == 0).join(new, keys, "left_semi").withColumnRenamed("sbin_run1", "sbin")
    return dies.groupBy(*D.WAFER_BIN).agg(F.count_distinct("x", "y").alias("recoverable"))


def load_report(new_dies: DataFrame, prior_stats: DataFrame, task_id: int, judged: DataFrame | None,
                pattern_model: VoteModel | None, observed: bool = True) -> DataFrame:
    """Report rows of one load with the recoveries and wafer signatures that the models find.

    Without judged dies only observed recoveries count; without a pattern
    model the signatures are null."""
    signatures = None if pattern_model is None else wafer_signatures_of(new_dies, pattern_model)
    recoverable = None if judged is None else recoverable_dies(judged, new_dies, observed)
    return report_rows(new_dies, prior_stats, signatures, task_id, recoverable)


def ordered(report: DataFrame) -> DataFrame:
    """Report order: lot, wafer as a number, sbin, insertion, yield, offset."""
    return report.orderBy("lot", F.col("wafer").try_cast("int"), "wafer", "sbin", "insertion", "yield", "offset")


def disposition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report the newest load against the prior limits and append it to
    lot_analysis; returns the appended rows in report order."""
    export = read_die_export(spark, base_dir)
    history = read_table(spark, base_dir, "lot_info")
    task = task_for(history)
    new = ingest.uncovered_dies(export, history).drop("product_type", "test_mode", "test_program",
                                                       "begin_ts", "end_ts").transform(checkpointed)
    rows = load_report(new, read_table(spark, base_dir, "lot_stats"), task, retests.judged_dies(export), signature_model(spark, base_dir))
    store = store_for(spark, base_dir)
    store.write_task_partition(rows, "lot_analysis")
    stored = spark.read.parquet(f"{store.path('lot_analysis')}/task_id={task}").withColumn(
        "task_id", F.lit(task).cast("bigint"))
    return ordered(stored.select(*REPORT_COLUMNS))
