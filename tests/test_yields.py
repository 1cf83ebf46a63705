import pytest
from sortfloor.plans import yields as Y

JOBS = ["lot_yield", "wafer_yield", "site_yield", "yield_rollup", "baseline_eligible", "baseline_stats",
        "upper_limits", "limit_offset", "review_candidates", "out_of_limit_bins", "attach_product",
        "restrict_to_batch"]


def test_yield_laws(spark, sf001):
    from pyspark.sql import functions as F
    lot = Y.lot_yield(spark, sf001)
    per_bin = lot.select("product_type", "lot", "insertion", "sbin", "yield").distinct()
    sums = per_bin.groupBy("product_type", "lot", "insertion").agg(F.sum("yield").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    roll = Y.yield_rollup(spark, sf001)
    totals = {r.scope: r.n for r in roll.groupBy("scope").agg(F.sum("qty").alias("n")).collect()}
    from sortfloor.sources.tables import read_die_export
    rows = read_die_export(spark, sf001).count()
    assert totals == {"lot": rows, "wafer": rows, "site": rows}
