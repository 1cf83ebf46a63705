import struct

import pytest
from sortfloor.sources.stdf_layout import RECORD_NAMES


def rec(typ, sub, body, little=True):
    return struct.pack("<HBB" if little else ">HBB", len(body), typ, sub) + body


def cn(text):
    raw = text.encode()
    return bytes([len(raw)]) + raw


def big_endian_file():
    """A small big-endian log made up for the test: one wafer, two parts."""
    b = ">"
    out = rec(0, 10, bytes([1, 4]), False)
    mir = struct.pack(b + "IIB", 100, 200, 1) + b"PNN" + struct.pack(b + "H", 0) + b" " + cn("LOT1") + cn("PROD")
    mir += cn("node") + cn("tstr") + cn("JOB") + cn("R1.0") + cn("") + cn("") + cn("") + cn("") + cn("S1")
    out += rec(1, 10, mir, False)
    out += rec(2, 10, struct.pack(b + "BBI", 1, 255, 1000) + cn("W7"), False)
    for site, (x, y, sb, flg) in enumerate([(3, 4, 0, 0), (5, 6, 7, 8)], 1):
        out += rec(5, 10, struct.pack(b + "BB", 1, site), False)
        out += rec(15, 10, struct.pack(b + "IBBBBf", 1000, 1, site, 0, 0, 1.5 * site) + cn("IDD"), False)
        out += rec(15, 10, struct.pack(b + "IBBBBf", 1000, 1, site, 0, 0, 2.5 * site), False)
        out += rec(5, 20, struct.pack(b + "BBBHHHhhI", 1, site, flg, 2, 1 if sb == 0 else 2, sb, x, y, 9), False)
    out += rec(2, 20, struct.pack(b + "BBIIIIII", 1, 255, 2000, 2, 0, 0, 1, 0) + cn("W7"), False)
    out += rec(1, 20, struct.pack(b + "I", 3000) + b"A", False)
    return out


def test_thirty_two_record_types():
    assert len(RECORD_NAMES) == 32 and len(set(RECORD_NAMES.values())) == 32


def test_jobs_on_a_made_up_file(spark, tmp_path):
    from pyspark.sql import functions as F
    from sortfloor.plans import stdf as P
    import datetime as dt
    base = tmp_path / "tables"
    base.mkdir()
    good = big_endian_file()
    bad = bytes.fromhex("0200000A0704")
    rows = [("/logs/a.stdf", dt.datetime(2026, 1, 5), len(good), good),
            ("/logs/b.stdf", dt.datetime(2026, 1, 5), len(bad), bad)]
    spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary") \
        .write.parquet(str(base / "stdf_files.parquet"))
    d = str(base)
    ing = P.stdf_ingest(spark, d).orderBy("seq").collect()
    assert [r.rec_name for r in ing][:4] == ["FAR", "MIR", "WIR", "PIR"] and {r.path for r in ing} == {"/logs/a.stdf"}
    ptr = P.stdf_ptr_results(spark, d).orderBy("seq").collect()
    assert [r.part_seq for r in ptr] == [3, 3, 7, 7] and ptr[0].test_txt == "IDD" and ptr[1].test_txt is None
    dies = P.stdf_dies(spark, d).orderBy("prr_seq").collect()
    assert [(r.x, r.y, r.sbin, r.wafer, r.lot, r.measstep) for r in dies] == [
        (3, 4, 0, "W7", "LOT1", "S1"), (5, 6, 7, "W7", "LOT1", "S1")]
    assert dies[0].results == {1000: 2.5} and dies[1].results == {1000: 5.0}
    assert dies[0].begin_ts == dt.datetime(1970, 1, 1, 0, 16, 40) and dies[0].end_ts == dt.datetime(1970, 1, 1, 0, 33, 20)
    chk = P.stdf_wafer_check(spark, d).collect()
    assert [(r.wrr_parts, r.prr_parts, r.wrr_good, r.prr_good, r.consistent) for r in chk] == [(2, 2, 1, 1, True)]
    exp = P.stdf_export(spark, d).collect()
    assert len(exp) == 1 and bytes(exp[0].content)[4] == 2
    assert P.stdf_ingest(spark, d).where(F.col("rec_name") == "UNK").count() == 0


def test_second_part_result_keeps_the_earlier_tests(spark, tmp_path):
    """A log made up for the test: one PIR, then test, PRR, test, PRR.  Results of
    one job stay readable after the next has decoded the files again."""
    from pyspark.sql import functions as F
    from sortfloor.plans import stdf as P

    test = lambda number: rec(15, 10, struct.pack("<IBBBBf", number, 1, 1, 0, 0, float(number)))
    part = rec(5, 20, struct.pack("<BBBHHHhhI", 1, 1, 0, 1, 1, 0, 2, 3, 9))
    log = rec(0, 10, bytes([2, 4])) + rec(5, 10, bytes([1, 1])) + test(10) + part + test(20) + part
    files = spark.createDataFrame([("a.stdf", bytearray(log))], "path string, content binary")
    files.withColumn("length", F.lit(len(log))).write.parquet(f"{tmp_path}/stdf_files.parquet")
    records = P.stdf_ingest(spark, str(tmp_path))
    found = [r.results for r in P.stdf_dies(spark, str(tmp_path)).orderBy("prr_seq").collect()]
    assert found == [{10: 10.0}, {10: 10.0, 20: 20.0}]
    assert records.count() == 6


def test_logs_are_loaded_once(spark, tmp_path):
    """Two logs with two parts each, a copy and a broken file, made up for the test."""
    from sortfloor.plans import stdf as P
    from sortfloor.schemas import LOT_INFO_SCHEMA, LOT_STATS_SCHEMA
    from sortfloor.sources.loads import Loads
    from sortfloor.sources.tables import Store

    logs, store = tmp_path / "logs", Store(spark, str(tmp_path / "tables"))
    logs.mkdir()
    (logs / "a.stdf").write_bytes(big_endian_file())
    (logs / "broken.stdf").write_bytes(b"no log")
    history, limits = spark.createDataFrame([], LOT_INFO_SCHEMA), spark.createDataFrame([], LOT_STATS_SCHEMA)
    load = lambda: sorted(str(tuple(r)) for r in P.load_logs(spark, str(logs), store, history, limits).collect())
    first = load()
    assert len(first) == 6 and load() == first
    ledger = Loads(store).read("loaded_logs", P.LEDGER).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.reason is None) for r in ledger) == [("a.stdf", True), ("broken.stdf", False)]

    (logs / "a again.stdf").write_bytes(big_endian_file())
    assert load() == first
    (logs / "b.stdf").write_bytes(big_endian_file().replace(b"LOT1", b"LOT2"))
    both = load()
    assert len(both) == 12 and set(first) < set(both) and {r.split(",")[0] for r in both} == {"(1", "(2"}
