import random

import pandas as pd
from pyspark.sql import functions as F

from sortfloor.operators import ingest, yields
from sortfloor.schemas import DIE_EXPORT_SCHEMA
from sortfloor.sources.tables import read_die_export, read_table


def _random_export(spark, seed, n=300):
    """Made-up dies with nulls and repeats, for property checks."""
    rng = random.Random(seed)
    names = DIE_EXPORT_SCHEMA.fieldNames()
    rows = []
    for _ in range(n):
        d = dict.fromkeys(names)
        d.update(lot=rng.choice(["L1", "L2", "L2 "]), wafer=rng.choice(["1", "2", None]),
                 producttype=rng.choice(["PRODUCT0000-A", "PRODUCT0001"]), measstep=rng.choice(["S1", "S2"]),
                 submeasstep="A", meascategory="PRODUCTIVE", testprgname="P", testprgrev="1",
                 site_no=rng.choice([1, 2, 3, None]), sbin=rng.choice([0, 0, 0, 5, 7, None]),
                 hbin=rng.choice([1, 2, None]), x=rng.randrange(5), y=rng.randrange(5))
        rows.append(tuple(d[k] for k in names))
    rows += rows[:10]
    return spark.createDataFrame(rows, DIE_EXPORT_SCHEMA)


def _brute_rollup(pdf):
    pdf = pdf.assign(product_type=pdf.producttype.str[:11], insertion=pdf.measstep, site=pdf.site_no)
    out = []
    scopes = {"lot": ["product_type", "lot", "insertion"], "wafer": ["product_type", "lot", "wafer", "insertion"],
              "site": ["product_type", "lot", "wafer", "site", "insertion"]}
    for scope, keys in scopes.items():
        g = pdf.groupby(keys + ["sbin", "hbin"], dropna=False).size().rename("qty").reset_index()
        tot = pdf.groupby(keys, dropna=False).size().rename("tot").reset_index()
        per_bin = pdf.groupby(keys + ["sbin"], dropna=False).size().rename("nb").reset_index()
        g = g.merge(tot, on=keys, how="left").merge(per_bin, on=keys + ["sbin"], how="left")
        for _, r in g.iterrows():
            key = tuple(None if pd.isna(r.get(k)) else r.get(k) for k in keys)
            out.append((scope, key, None if pd.isna(r.sbin) else int(r.sbin),
                        None if pd.isna(r.hbin) else int(r.hbin), int(r.qty), round(r.nb / r.tot, 9)))
    return sorted(out, key=str)


def test_rollup_matches_brute_force(spark):
    for seed in range(3):
        export = _random_export(spark, seed)
        got = []
        scopes = {"lot": ["product_type", "lot", "insertion"], "wafer": ["product_type", "lot", "wafer", "insertion"],
                  "site": ["product_type", "lot", "wafer", "site", "insertion"]}
        for r in yields.yield_rollup(export, rounded=False).collect():
            key = tuple(r[k] for k in scopes[r.scope])
            got.append((r.scope, key, r.sbin, r.hbin, r.qty, round(r["yield"], 9)))
        pdf = export.select("lot", "wafer", "producttype", "measstep", "site_no", "sbin", "hbin").toPandas()
        assert sorted(got, key=str) == _brute_rollup(pdf)


def test_results_ignore_partitioning(spark, sf0001):
    export = read_die_export(spark, sf0001)
    a = sorted(map(str, yields.yield_rollup(export).collect()))
    b = sorted(map(str, yields.yield_rollup(export.repartition(7, "x")).collect()))
    assert a == b


def test_load_plans_stay_in_the_jvm(spark, sf0001):
    export = read_die_export(spark, sf0001)
    history = read_table(spark, sf0001, "lot_info")
    new = ingest.uncovered_dies(export, history).drop("product_type")
    for df in (yields.rollup_offsets(new, read_table(spark, sf0001, "lot_stats")),
               yields.rebuild_limits(yields.yield_rollup(new, rounded=False), read_table(spark, sf0001, "lot_stats")),
               ingest.history_rows(ingest.uncovered_dies(export, history), F.lit(3))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "NestedLoop" not in plan
