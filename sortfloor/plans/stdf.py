"""Tester-log jobs: decoding STDF files into record tables, linking test
results to parts, building die records and wafer checks, and writing files
back out as little-endian STDF."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortfloor.plans.load import LOT_DATA_COLUMNS, lot_data_rows, store_for, task_for
from sortfloor.session import checkpointed, table_path
from sortfloor.sources import stdf
from sortfloor.sources.loads import Loads
from sortfloor.sources.tables import Store, make_folder, path_exists

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, content) of the tester logs: the folder's table of them or, without one, its log files."""
    table = table_path(base_dir, "stdf_files")
    return spark.read.parquet(table) if path_exists(spark, table) else stdf.read_logs(spark, base_dir)


def decoded(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(records, errors) of the folder's tester logs, decoded once and kept
    in the store by record type, so that every typed table reads only its own
    records instead of decoding the files again."""
    store = store_for(spark, base_dir)
    store.replace(stdf.split_files(log_files(spark, base_dir)), "stdf_records", ["rec_name"])
    all_rows = store.read("stdf_records")
    return (all_rows.where(F.col("reason").isNull()).drop("reason"),
            all_rows.where(F.col("reason").isNotNull()).select("path", "reason"))


def stdf_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of every decodable tester log, in file order.

    The typed table of every record type found and the error table are
    written to the store beside the records, as new versions: results of
    earlier calls stay readable."""
    store = store_for(spark, base_dir)
    recs, errs = decoded(spark, base_dir)
    store.replace(errs, "stdf_errors")
    present = {r["rec_name"] for r in recs.select("rec_name").distinct().collect()}
    for name in sorted(n for n in stdf.LAYOUTS if n in present):
        store.replace(stdf.typed(recs, name), f"stdf_tables/{name}")
    store.replace(recs.where(~F.col("rec_name").isin(*stdf.LAYOUTS)).select(
        "path", "seq", "rec_typ", "rec_sub", "body"), "stdf_tables/raw")
    return recs.select("path", "seq", "rec_name", "rec_typ", "rec_sub", "body_length")


def _with_part(recs: DataFrame) -> DataFrame:
    """PIR, PTR and PRR rows with ``part_seq``: the seq of the latest PIR of
    the same head and site at or before the row."""
    pir = stdf.typed(recs, "PIR").select("path", "seq", "head_num", "site_num", F.lit("PIR").alias("kind"))
    ptr = stdf.typed(recs, "PTR").select("path", "seq", "head_num", "site_num", F.lit("PTR").alias("kind"),
                                         "test_num", "test_flg", "parm_flg", "result", "test_txt")
    prr = stdf.typed(recs, "PRR").select("path", "seq", "head_num", "site_num", F.lit("PRR").alias("kind"),
                                         "hard_bin", "soft_bin", "x_coord", "y_coord", "part_flg")
    rows = pir.unionByName(ptr, allowMissingColumns=True).unionByName(prr, allowMissingColumns=True)
    w = Window.partitionBy("path", "head_num", "site_num").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    part = F.last(F.when(F.col("kind") == "PIR", F.col("seq")), ignorenulls=True).over(w)
    return rows.withColumn("part_seq", part)


def stdf_ptr_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed parametric results of every PTR, linked to the PIR of its part."""
    recs, _ = decoded(spark, base_dir)
    r = _with_part(recs).where(F.col("kind") == "PTR")
    return r.select("path", "seq", F.col("test_num").cast("bigint"), F.col("head_num").cast("int"),
                    F.col("site_num").cast("int"), F.col("test_flg").cast("int"), F.col("parm_flg").cast("int"),
                    "result", "test_txt", F.col("part_seq").cast("int"))


def _open_wafer(recs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (path, seq, head_num, ...) with the latest WIR of the same
    head before each row: wir_seq, wafer, begin_ts."""
    wir = stdf.typed(recs, "WIR").select("path", "seq", "head_num", F.col("wafer_id").alias("_wafer"),
                                          F.col("start_t").alias("_start"), F.lit(True).alias("_wir"))
    u = rows.withColumn("_wir", F.lit(False)).unionByName(wir, allowMissingColumns=True)
    w = Window.partitionBy("path", "head_num").orderBy("seq").rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    u = u.withColumns({
        "wir_seq": F.last(F.when(F.col("_wir"), F.col("seq")), ignorenulls=True).over(w),
        "wafer": F.last(F.when(F.col("_wir"), F.col("_wafer")), ignorenulls=True).over(w),
        "wafer_start": F.last(F.when(F.col("_wir"), F.col("_start")), ignorenulls=True).over(w),
    })
    return u.where(~F.col("_wir")).drop("_wir", "_wafer", "_start")


def _ntz(seconds) -> F.Column:
    return F.expr(f"timestampadd(SECOND, {seconds}, {EPOCH})")


def stdf_dies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One die record per PRR: lot, product and program from the MIR, wafer
    and times from the surrounding WIR and WRR, bins and position from the
    PRR, and the results of the part's PTRs as a map by test number."""
    return dies_of(decoded(spark, base_dir)[0])


def dies_of(recs: DataFrame) -> DataFrame:
    """The die records of ``stdf_dies`` from decoded records."""
    mir = stdf.typed(recs, "MIR").groupBy("path").agg(F.min_by(F.struct(
        F.col("lot_id").alias("lot"), F.col("part_typ").alias("producttype"), F.col("job_nam").alias("testprgname"),
        F.col("job_rev").alias("testprgrev"), F.col("test_cod").alias("measstep")), F.col("seq")).alias("m"))
    parts = _with_part(recs)
    prr = parts.where(F.col("kind") == "PRR").select("path", "seq", "head_num", "site_num", "part_seq", "hard_bin",
                                                     "soft_bin", "x_coord", "y_coord")
    ptr = parts.where(F.col("kind") == "PTR").select("path", "seq", "head_num", "site_num", "part_seq", "test_num",
                                                     "result")
    # A PRR has the results since its part's PIR, also if it is not the part's first.
    ends = prr.select("path", "head_num", "site_num", "part_seq", F.col("seq").alias("prr_seq"))
    tests = ptr.join(ends, ["path", "head_num", "site_num", "part_seq"]).where("seq < prr_seq").groupBy(
        "path", "prr_seq", "part_seq", "test_num").agg(
        F.max_by("result", "seq").alias("result"))
    results = tests.groupBy("path", "prr_seq", "part_seq").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("test_num").cast("bigint"), "result"))).alias("results"))
    res = results.select(F.col("path").alias("r_path"), F.col("prr_seq").alias("r_prr"),
                         F.col("part_seq").alias("r_part"), "results")
    dies = prr.join(res, (F.col("path") == F.col("r_path")) & (F.col("seq") == F.col("r_prr"))
                    & F.col("part_seq").eqNullSafe(F.col("r_part")), "left").select(
        "path", F.col("seq").alias("prr_seq"), "head_num", "site_num", "hard_bin", "soft_bin", "x_coord",
        "y_coord", "results")
    wrr = stdf.typed(recs, "WRR").select("path", "seq", "head_num", F.col("finish_t").alias("_finish"),
                                          F.lit(True).alias("_wrr"))
    placed = _open_wafer(recs, dies.withColumnRenamed("prr_seq", "seq"))
    u = placed.withColumn("_wrr", F.lit(False)).unionByName(wrr, allowMissingColumns=True)
    fw2 = Window.partitionBy("path", "head_num").orderBy("seq").rowsBetween(Window.currentRow,
                                                                             Window.unboundedFollowing)
    u = u.withColumn("_end", F.first(F.when(F.col("_wrr"), F.col("_finish")), ignorenulls=True).over(fw2)) \
        .where(~F.col("_wrr"))
    out = u.join(mir, "path", "left")
    empty = F.create_map().cast("map<bigint,double>")
    return out.select(
        "path", F.col("seq").cast("int").alias("prr_seq"), F.col("m.lot").alias("lot"),
        F.col("m.producttype").alias("producttype"), F.col("m.testprgname").alias("testprgname"),
        F.col("m.testprgrev").alias("testprgrev"), F.col("m.measstep").alias("measstep"), "wafer",
        _ntz("wafer_start").alias("begin_ts"), _ntz("_end").alias("end_ts"),
        F.col("site_num").cast("int").alias("site_no"), F.col("hard_bin").cast("int").alias("hbin"),
        F.col("soft_bin").cast("int").alias("sbin"), F.col("x_coord").cast("int").alias("x"),
        F.col("y_coord").cast("int").alias("y"), F.coalesce("results", empty).alias("results"))


def stdf_wafer_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each WRR's part and good-part counts against the PRRs of its wafer."""
    recs, _ = decoded(spark, base_dir)
    prr = stdf.typed(recs, "PRR").select("path", "seq", "head_num", "part_flg", F.lit("PRR").alias("kind"))
    wrr = stdf.typed(recs, "WRR").select("path", "seq", "head_num", F.lit("WRR").alias("kind"), "wafer_id",
                                          "part_cnt", "good_cnt")
    placed = _open_wafer(recs, prr.unionByName(wrr, allowMissingColumns=True))
    good = ((F.col("part_flg").bitwiseAND(F.lit(24))) == 0).cast("long")
    w = Window.partitionBy("path", "head_num", "wir_seq").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = placed.withColumns({
        "prr_parts": F.sum((F.col("kind") == "PRR").cast("long")).over(w),
        "prr_good": F.sum(F.when(F.col("kind") == "PRR", good).otherwise(0)).over(w),
    }).where(F.col("kind") == "WRR")
    out = counted.select("path", F.col("wafer_id").alias("wafer"), F.col("part_cnt").cast("bigint").alias("wrr_parts"),
                         F.col("good_cnt").cast("bigint").alias("wrr_good"),
                         F.col("prr_parts").cast("bigint"), F.col("prr_good").cast("bigint"))
    return out.withColumn("consistent", (F.col("wrr_parts") == F.col("prr_parts"))
                          & (F.col("wrr_good") == F.col("prr_good")))


LEDGER = T.StructType([T.StructField("task_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in ("path", "digest", "reason")]])
LOT_DATA = T.StructType([
    T.StructField(name, T.LongType() if name in ("task_id", "qty") else T.DoubleType() if name in ("yield", "offset")
                  else T.IntegerType() if name in ("site", "sbin", "hbin") else T.StringType()) for name in LOT_DATA_COLUMNS])


def load_logs(spark: SparkSession, folder: str, store: Store, history: DataFrame, limits: DataFrame) -> DataFrame:
    """Load a folder of tester logs into ``lot_data``; the rows of all loads that its files were part of.

    Every log is loaded once: the ledger ``loaded_logs`` knows it by its content, under
    any name, together with the reason if it can't be decoded.  Logs that arrived
    since the last call are a load of their own.  Ledger and yields are committed together.
    """
    loads = Loads(store)
    files = stdf.read_logs(spark, folder).select("path", "content", F.sha2("content", 256).alias("digest"))
    ledger = loads.read("loaded_logs", LEDGER)
    new = files.join(ledger, "digest", "left_anti")
    if not new.isEmpty():
        task = max([task_for(history), *(t + 1 for t in loads.runs())])
        rows = stdf.split_files(new).transform(checkpointed)
        reasons = rows.where("reason is not null").select("path", "reason")
        run = loads.start(task)
        run.write(lot_data_rows(dies_of(rows.where("reason is null")), limits, task), "lot_data")
        run.write(new.select("path", "digest").join(reasons, "path", "left"), "loaded_logs")
        run.commit()
    tasks = files.select("digest").join(loads.read("loaded_logs", LEDGER), "digest").select("task_id").distinct()
    return loads.read("lot_data", LOT_DATA).join(F.broadcast(tasks), "task_id", "left_semi").select(*LOT_DATA_COLUMNS)


def stdf_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decodable log as a little-endian STDF file, written to a new folder
    under ``stdf_logs`` in the store; returns source paths and the files' contents."""
    store = store_for(spark, base_dir)
    recs, _ = decoded(spark, base_dir)
    folder = f"{store.path('stdf_logs')}/{uuid.uuid4().hex}"
    make_folder(spark, folder)
    store.replace(stdf.write_logs(stdf.export_files(recs), folder), "stdf_export")
    written = stdf.read_logs(spark, folder).select(F.substring_index("path", "/", -1).alias("file"), "content")
    return store.read("stdf_export").join(written, "file").select("path", "content")
