"""Loads without new dies, tasks with differing columns, and final die results."""

import random

import pytest
from pyspark.sql import functions as F

from sortfloor.operators.disposition import final_dies
from sortfloor.plans import load
from sortfloor.schemas import DIE_EXPORT_SCHEMA, LOT_INFO_SCHEMA
from sortfloor.sources.tables import Store, normalize_headers, read_export_csv


def dies(spark, rows):
    """Export rows from dicts; columns that a row does not name are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in DIE_EXPORT_SCHEMA.names) for r in rows], DIE_EXPORT_SCHEMA)


ROW = dict(lot="L1", wafer="3", producttype="AB123456789-R", measstep="S1", submeasstep="A", meascategory="PRODUCTIVE", testprgname="P",
           testprgrev="R1", begintimestamp="2026-01-05 10:00:00", endtimestamp="2026-01-05 10:01:00", hbin=1, sbin=0, site_no=1, x=1, y=1)


@pytest.fixture
def folder(spark, tmp_path):
    dies(spark, [ROW]).write.parquet(f"{tmp_path}/die_export.parquet")
    return str(tmp_path)


def write_limits(spark, folder):
    spark.createDataFrame([], "family string, product_type string, scope string, insertion string, sbin int, mean double, std double, "
                              "default_ub_formula string, default_ub double, min_ub double, custom_ub double").write.parquet(f"{folder}/lot_stats.parquet")


def test_load_without_new_dies_is_empty(spark, folder):
    write_limits(spark, folder)
    history = load.ingest.history_rows(load.ingest.with_load_keys(dies(spark, [ROW])), F.lit(4))
    history.write.parquet(f"{folder}/lot_info.parquet")
    assert load.lot_info_table(spark, folder).count() == 0
    assert load.lot_data_table(spark, folder).count() == 0


def test_dies_without_times_are_loaded(spark, tmp_path):
    dies(spark, [ROW | {"begintimestamp": None, "endtimestamp": None}]).write.parquet(f"{tmp_path}/die_export.parquet")
    spark.createDataFrame([], LOT_INFO_SCHEMA).write.parquet(f"{tmp_path}/lot_info.parquet")
    row = load.lot_info_table(spark, str(tmp_path)).first()
    assert (row.task_id, row.lot, row.begin_timestamp) == (1, "L1", None)


def test_new_dies_have_the_columns_of_every_task(spark, tmp_path):
    store, history = Store(spark, str(tmp_path)), spark.createDataFrame([], LOT_INFO_SCHEMA)
    load.load_history(store, dies(spark, [ROW | {"vmin": "1"}]), history, 1)
    load.load_history(store, dies(spark, [ROW | {"tdiode": "2"}]), history, 2)
    found = {r.task_id: (r.vmin, r.tdiode) for r in store.read("new_dies").collect()}
    assert found == {1: ("1", None), 2: (None, "2")}


def test_undeclared_measurements_survive(spark, tmp_path):
    rows = spark.createDataFrame([("L1", "2.5")], "lot string, `My_Test;mA` string")
    rows.write.option("header", True).csv(f"{tmp_path}/a")
    assert read_export_csv(spark, f"{tmp_path}/a").first()["my_test"] == "2.5"
    with pytest.raises(ValueError):
        normalize_headers(rows.withColumn("MY_TEST", F.lit(1)))


def test_final_result_of_each_die(spark):
    source = random.Random(1)
    rows = [ROW | {"x": source.randint(1, 6), "measstep": source.choice(["S1", "S2"]), "submeasstep": source.choice("AB"),
                   "sbin": source.choice([0, 0, 4, 7, None]), "begintimestamp": source.choice([None, "2026-01-05 10:00:00", "2026-01-06 10:00:00"])}
            for _ in range(60)]
    expected = {}
    for x in {r["x"] for r in rows if r["sbin"] is not None}:
        mine = [r for r in rows if r["x"] == x and r["sbin"] is not None]
        last = {s: max((r["submeasstep"], r["begintimestamp"] or "", r["sbin"]) for r in mine if r["measstep"] == s)[2] for s in {r["measstep"] for r in mine}}
        bad = [last[s] for s in sorted(last) if last[s]]
        expected[x] = (len(last), not bad, bad[0] if bad else 0, not bad and any(r["sbin"] for r in mine))
    found = {r.x: (r.insertions, r.good, r.final_sbin, r.recovered) for r in final_dies(dies(spark, rows + rows)).collect()}
    assert found == expected
