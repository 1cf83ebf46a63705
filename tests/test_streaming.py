import datetime as dt

from pyspark.sql import functions as F

from sortfloor.schemas import DIE_EXPORT_SCHEMA, LOT_INFO_SCHEMA
from sortfloor.sources.tables import Store
from sortfloor.streaming.ingest import IncrementalLoad


def _export_rows(lot, start_hour, n):
    names = DIE_EXPORT_SCHEMA.fieldNames()
    rows = []
    for i in range(n):
        d = dict.fromkeys(names)
        d.update(lot=lot, wafer="1", producttype="PRODUCT0000-REV", measstep="S1", submeasstep="A",
                 meascategory="PRODUCTIVE", testprgname="PROG", testprgrev="P2.0", sbin=i % 3, hbin=1,
                 site_no=1 + i % 2, x=i, y=0,
                 begintimestamp=f"2024-01-01 {start_hour:02d}:{i:02d}:00",
                 endtimestamp=f"2024-01-01 {start_hour:02d}:{i:02d}:30")
        rows.append(tuple(d[k] for k in names))
    return rows


def test_each_arrival_is_a_task_and_restart_resumes(spark, tmp_path):
    folder, ckpt = str(tmp_path / "arrivals"), str(tmp_path / "ckpt")
    store = Store(spark, str(tmp_path / "tables"))
    seed = spark.createDataFrame([(4, "PRODUCT0000", "L0", "wafer", "S1AP", "PROG", dt.datetime(2024, 1, 1, 8),
                                   dt.datetime(2024, 1, 1, 9))], LOT_INFO_SCHEMA)
    write = spark.createDataFrame
    write(_export_rows("L1", 10, 5), DIE_EXPORT_SCHEMA).coalesce(1).write.parquet(f"{folder}/a")
    write(_export_rows("L2", 11, 4), DIE_EXPORT_SCHEMA).coalesce(1).write.parquet(f"{folder}/b")
    # A file that repeats dies already covered by the seed history adds nothing.
    write(_export_rows("L0", 8, 3), DIE_EXPORT_SCHEMA).coalesce(1).write.parquet(f"{folder}/c")
    loader = IncrementalLoad(spark, store, seed, None, name="t")
    loader.run(f"{folder}/*", ckpt)
    first = loader.appended_history().collect()
    assert sorted((r.task_id, r.lot) for r in first) == [(5, "L1"), (6, "L2")]
    # A restart with one more arrival applies only the new file.
    write(_export_rows("L3", 12, 2), DIE_EXPORT_SCHEMA).coalesce(1).write.parquet(f"{folder}/d")
    again = IncrementalLoad(spark, store, seed, None, name="t")
    again.run(f"{folder}/*", ckpt)
    rows = again.appended_history().collect()
    assert sorted((r.task_id, r.lot) for r in rows) == [(5, "L1"), (6, "L2"), (7, "L3")]


def test_replayed_batch_keeps_its_task(spark, tmp_path):
    store = Store(spark, str(tmp_path / "tables"))
    seed = spark.createDataFrame([], LOT_INFO_SCHEMA)
    batch = spark.createDataFrame(_export_rows("L9", 10, 3), DIE_EXPORT_SCHEMA)
    loader = IncrementalLoad(spark, store, seed, None, name="r")
    loader.apply(batch, 0)
    loader.apply(batch, 0)
    rows = loader.appended_history().collect()
    assert [(r.task_id, r.lot) for r in rows] == [(1, "L9")]
    dies = spark.read.parquet(store.path("new_dies")).where(F.col("task_id") == 1).count()
    assert dies == 3


def test_text_exports_match_columns_by_name(spark, tmp_path):
    folder, store = str(tmp_path / "arrivals"), Store(spark, str(tmp_path / "tables"))
    rows = spark.createDataFrame(_export_rows("L5", 10, 3), DIE_EXPORT_SCHEMA)
    swapped = rows.select(*reversed(rows.columns), F.lit("1.5").alias("fresh_test;mA"))
    swapped.coalesce(1).write.option("header", True).csv(f"{folder}/a")
    loader = IncrementalLoad(spark, store, spark.createDataFrame([], LOT_INFO_SCHEMA), None)
    loader.run(f"{folder}/*", str(tmp_path / "ckpt"), file_format="csv")
    assert [r.lot for r in loader.appended_history().collect()] == ["L5"]
    assert [r.fresh_test for r in store.read("new_dies").collect()] == ["1.5"] * 3


def test_a_new_checkpoint_keeps_earlier_tasks(spark, tmp_path):
    store, seed = Store(spark, str(tmp_path / "tables")), spark.createDataFrame([], LOT_INFO_SCHEMA)
    for i, lot in enumerate(("L1", "L2")):
        spark.createDataFrame(_export_rows(lot, 10, 2), DIE_EXPORT_SCHEMA).write.parquet(str(tmp_path / lot))
        loader = IncrementalLoad(spark, store, seed, None)
        loader.run(str(tmp_path / lot), str(tmp_path / f"ckpt{i}"), files_per_batch=100)
    assert sorted((r.task_id, r.lot) for r in loader.appended_history().collect()) == [(1, "L1"), (2, "L2")]
