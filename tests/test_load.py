import os

import pytest
from pyspark.sql import functions as F
from sortfloor.operators import ingest
from sortfloor.plans import load as L

JOBS = ["clean_dies", "drop_empty_columns", "new_records", "next_task_id", "lot_summary", "latest_task",
        "table_profile", "die_quarantine", "lot_info_table", "lot_data_table", "lot_stats_table"]


def test_rerun_replaces_task(spark, sf0001):
    first = sorted(map(str, L.lot_data_table(spark, sf0001).collect()))
    second = sorted(map(str, L.lot_data_table(spark, sf0001).collect()))
    assert first == second
    store = L.store_for(spark, sf0001)
    assert store.read("lot_data").count() == len(first)


def _history(spark, rows):
    from sortfloor.schemas import LOT_INFO_SCHEMA
    import datetime as dt
    return spark.createDataFrame([(1, "PRODUCT0000", "L1", "wafer", "S1AP", "PROG",
                                   dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11))], LOT_INFO_SCHEMA)


def _export(spark, rows):
    from sortfloor.schemas import DIE_EXPORT_SCHEMA
    full = []
    for r in rows:
        d = dict.fromkeys(DIE_EXPORT_SCHEMA.fieldNames())
        d.update(lot="L1", wafer="1", producttype="PRODUCT0000-REV", measstep="S1", submeasstep="A",
                 meascategory="PRODUCTIVE", testprgname="PROG", testprgrev="P2.0", sbin=0, hbin=1, site_no=1, x=0, y=0)
        d.update(r)
        full.append(tuple(d[k] for k in DIE_EXPORT_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, DIE_EXPORT_SCHEMA)


def test_interval_anti_join(spark):
    export = _export(spark, [
        dict(begintimestamp="2024-01-01 10:00:00", endtimestamp="2024-01-01 11:00:00", x=1),
        dict(begintimestamp="2024-01-01 10:30:00", endtimestamp="2024-01-01 11:00:01", x=2),
        dict(begintimestamp=None, endtimestamp="2024-01-01 10:30:00", x=3),
        dict(begintimestamp="", endtimestamp="2024-01-01 10:30:00", x=4),
        dict(begintimestamp="2024-01-01 10:10:00", endtimestamp="2024-01-01 10:20:00", x=5, lot="L1 "),
        dict(begintimestamp="2024-01-01 10:10:00", endtimestamp="2024-01-01 10:20:00", x=6, meascategory="Productive"),
    ])
    kept = sorted(r.x for r in ingest.new_records(export, _history(spark, None)).collect())
    assert kept == [2, 3, 4, 5, 6]


def test_anti_join_is_not_nested_loop(spark, sf001):
    plan = L.new_records(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_test_mode_letters(spark):
    export = _export(spark, [dict(meascategory=c, x=i) for i, c in
                             enumerate(["PRODUCTIVE", "ENGINEERING", "ANALYSIS", "Productive"])])
    modes = [r.test_mode for r in ingest.clean_dies(export).orderBy("x").collect()]
    assert modes == ["S1AP", "S1AE", "S1AX", "S1AProductive"]


def test_measurements_parse(spark):
    vals = ["1.5", "-2e3", "", "NaN", "#OVF", None, ".5", "1e999"]
    export = _export(spark, [dict(idd_static=v, x=i) for i, v in enumerate(vals)])
    got = [r.idd_static for r in ingest.clean_dies(export).orderBy("x").collect()]
    assert got[:7] == [1.5, -2000.0, None, None, None, None, 0.5]
    from sortfloor.plans.disposition import failing_rows
    zero = [r.idd_static for r in failing_rows(export.withColumn("sbin", F.lit(5))).orderBy("x").collect()]
    assert zero == [1.5, -2000.0, 0.0, 0.0, 0.0, 0.0, 0.5, 0.0]
