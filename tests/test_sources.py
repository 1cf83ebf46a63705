import pytest
from pyspark.sql import functions as F

from sortfloor.sources.tables import Store, normalize_headers, read_export_csv, read_query, write_extract


def test_headers_are_normalised(spark):
    df = spark.createDataFrame([("a", "1", "2", "0.5")], "`LOT` string, `SBIN` string, `Site_No` string, "
                                                         "`vmin;V` string")
    assert normalize_headers(df).columns == ["lot", "vmin", "sbin", "site_no"]
    clash = spark.createDataFrame([("1", "2")], "`vmin;V` string, `VMIN;mV` string")
    with pytest.raises(ValueError):
        normalize_headers(clash)


def test_csv_exports_with_differing_headers(spark, tmp_path):
    a = tmp_path / "a.txt"
    a.write_text("LOT,WAFER,SBIN,HBIN,vmin;V\nL1,1,0,1,0.5\nL1,1,5,2,#OVF\n")
    b = tmp_path / "b.txt"
    b.write_text("lot,wafer,sbin,hbin,site_no,idd_static;mA\nL2,3,7,4,2,12.5\n")
    df = read_export_csv(spark, [str(a), str(b)])
    rows = sorted(df.select("lot", "sbin", "site_no", "vmin", "idd_static").collect(), key=str)
    assert [tuple(r) for r in rows] == [("L1", 0, None, "0.5", None), ("L1", 5, None, "#OVF", None),
                                        ("L2", 7, 2, None, "12.5")]


def test_sql_over_a_table_folder(spark, sf0001):
    n = read_query(spark, sf0001, "SELECT count(*) AS n FROM lot_stats WHERE scope = :s", {"s": "site"},
                   tables=["lot_stats"]).first().n
    assert n == spark.read.parquet(f"{sf0001}/lot_stats.parquet").where(F.col("scope") == "site").count()


def test_store_replace_keeps_a_version_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path / "s"))
    store.replace(spark.range(3), "t")
    assert store.read("t").count() == 3
    store.replace(spark.range(5), "t")
    assert store.read("t").count() == 5
    write_extract(store.read("t"), str(tmp_path / "x"))
    assert spark.read.option("header", True).csv(str(tmp_path / "x")).count() == 5
