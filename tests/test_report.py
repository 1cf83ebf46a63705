import math

from pyspark.sql import functions as F

from sortfloor.operators import disposition as D
from sortfloor.operators import yields
from sortfloor.plans.report import report_rows
from sortfloor.schemas import DIE_EXPORT_SCHEMA

STATS = ("family string, product_type string, scope string, insertion string, sbin int, mean double, std double, "
         "default_ub_formula string, default_ub double, min_ub double, custom_ub double")


def _wafer(spark):
    """One made-up wafer: site 1 has 2 passes, 2 dies in sbin 5 / hbin 2 and
    1 in sbin 5 / hbin 3; site 2 has 5 passes."""
    names = DIE_EXPORT_SCHEMA.fieldNames()
    spec = [(1, 0, 1)] * 2 + [(1, 5, 2)] * 2 + [(1, 5, 3)] + [(2, 0, 1)] * 5
    rows = []
    for i, (site, sbin, hbin) in enumerate(spec):
        d = dict.fromkeys(names)
        d.update(lot="L1", wafer="1", producttype="PRODUCT0000", measstep="S1", submeasstep="A",
                 meascategory="PRODUCTIVE", testprgname="P", testprgrev="1.0", site_no=site, sbin=sbin, hbin=hbin,
                 x=i, y=0, begintimestamp="2024-01-01 10:00:00", endtimestamp="2024-01-01 10:00:05")
        rows.append(tuple(d[k] for k in names))
    return spark.createDataFrame(rows, DIE_EXPORT_SCHEMA)


def test_wafer_yields_offsets_and_site_yield(spark):
    dies = _wafer(spark)
    empty = spark.createDataFrame([], STATS)
    off = {(r.sbin, r.hbin): (r.qty, r.yield_, r.offset) for r in
           yields.limit_offset(yields.wafer_yield(dies), empty).withColumnRenamed("yield", "yield_").collect()}
    assert off == {(0, 1): (7, 0.7, -0.69), (5, 2): (2, 0.3, -0.29), (5, 3): (1, 0.3, -0.29)}
    site = yields.attach_limit(yields.site_yield(dies), empty, "site").where("site = 1 and sbin = 5").collect()
    assert all(math.isclose(r["yield"], 0.6) and math.isclose(r.limit - r["yield"], -0.45) for r in site)


def test_root_cause_new_then_site_list(spark):
    dies = _wafer(spark)
    empty = spark.createDataFrame([], STATS)
    rows = {r.sbin: r for r in report_rows(dies, empty, None, 1).collect()}
    assert rows[0].root_cause == "NA" and rows[0].pf == "fail" and rows[0].wafer_signature == ""
    assert rows[5].root_cause == "new" and rows[5].pf == "fail"
    base = spark.createDataFrame([("A1G", "PRODUCT0000", "site", "S1", 5, 0.0, 0.0, "", 0.15, 0.15, None)], STATS)
    rows = {r.sbin: r for r in report_rows(dies, base, None, 1).collect()}
    assert rows[5].root_cause == "site1 3qty"
    lists = {r.sbin: (r.sites, r.site_list) for r in D.failing_site_list(yields.site_yield(dies), base).collect()}
    # The pass bin has no site limit either, so both sites exceed the 0.15 default.
    assert lists == {5: (1, "site1 3qty"), 0: (2, "site1 2qty, site2 5qty")}


def test_baseline_filter_keeps_only_the_expected_pass_yields(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.4), (0, 0.6), (5, 0.9), (None, 0.1), (None, 0.5)],
                               "sbin int, yield double")
    kept = {(r.sbin, r["yield"]) for r in yields.baseline_eligible(df).collect()}
    assert kept == {(0, 0.2), (0, 0.6), (5, 0.9), (None, 0.1)}
    strict = {(r.sbin, r["yield"]) for r in yields.baseline_eligible(df, strict=True).collect()}
    assert (0, 0.6) in strict and (0, 0.2) not in strict


def test_limit_arithmetic(spark):
    df = spark.createDataFrame([("lot", 0.04, 0.02), ("site", 0.04, 0.02), ("lot", 0.004, 0.0)],
                               "scope string, mean double, std double")
    got = [round(r.d, 5) for r in df.select(yields.default_upper_bound(F.col("mean"), F.col("std"),
                                                                       F.col("scope")).alias("d")).collect()]
    assert got == [0.1604, 0.1804, 0.00404]


def _retested_dies(spark):
    """Made-up probes (x, submeasstep, sbin) of four dies."""
    names = DIE_EXPORT_SCHEMA.fieldNames()
    spec = [
        (1, "A", 5), (1, "B", 0),      # failed, passed on retest -> 1
        (2, "A", 7), (2, "B", 7),      # failed, failed again -> 0
        (3, "A", 5),                   # never retested -> not a training row
        (4, "A", 0), (4, "B", 0),      # passed first -> not a training row
    ]
    rows = []
    for x, sub, sbin in spec:
        d = dict.fromkeys(names)
        d.update(lot="L1", wafer="1", producttype="PRODUCT0000", measstep="S1", submeasstep=sub,
                 meascategory="PRODUCTIVE", testprgname="P", testprgrev="1.0", site_no=1, sbin=sbin, hbin=1,
                 x=x, y=0, idd_static=str(x))
        rows.append(tuple(d[k] for k in names))
    return spark.createDataFrame(rows, DIE_EXPORT_SCHEMA)


def test_a_null_wafer_has_its_own_sites(spark):
    dies = _wafer(spark).withColumn("wafer", F.lit(None).cast("string"))
    base = spark.createDataFrame([("A1G", "PRODUCT0000", "site", "S1", 5, 0.0, 0.0, "", 0.15, 0.15, None)], STATS)
    rows = {r.sbin: r for r in report_rows(dies, base, None, 1).collect()}
    assert rows[5].root_cause == "site1 3qty"
