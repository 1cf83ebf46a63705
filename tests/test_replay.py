from pyspark.sql import functions as F

from sortfloor.functions.columns import parse_time, round5
from sortfloor.operators import yields
from sortfloor.plans.replay import replay
from sortfloor.session import checkpointed
from sortfloor.sources.tables import read_die_export, read_table


def test_equals_one_load_after_the_other(spark, sf001):
    dies = read_die_export(spark, sf001)
    limits = read_table(spark, sf001, "lot_stats")
    # More overrides, so that some survive a month and some don't.
    limits = limits.withColumn("custom_ub", F.when(F.col("sbin") % 2 == 1, F.col("min_ub") + 0.01))
    judged, left = replay(dies, limits)
    got, tables = {}, {}
    for r in judged.collect():
        got.setdefault(str(r["month"]), []).append(str(tuple(r)[1:]))
    for r in left.collect():
        tables.setdefault(str(r["month"]), []).append(str(tuple(r)[1:]))

    dated = dies.withColumn("month", F.trunc(parse_time("begintimestamp"), "month")).where("month is not null").cache()
    months = sorted(r["month"] for r in dated.select("month").distinct().collect())
    assert sorted(got) == [str(m) for m in months] and len(months) > 2
    overrides = []
    for month in months:
        own = dated.where(F.col("month") == month).drop("month")
        rows = yields.rollup_offsets(own, limits).select(
            "scope", "product_type", "lot", "wafer", "site", "insertion", "sbin", "hbin", "qty", round5("yield"), round5("limit"), round5("offset"))
        assert sorted(got[str(month)]) == sorted(str(tuple(r)) for r in rows.collect())
        limits = yields.rebuild_limits(yields.yield_rollup(own, rounded=False), limits).transform(checkpointed)
        assert sorted(tables[str(month)]) == sorted(str(tuple(r)) for r in limits.collect())
        overrides.append(limits.where("custom_ub is not null").count())
    assert overrides[0] > overrides[-1] > 0
