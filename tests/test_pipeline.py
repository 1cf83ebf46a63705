import pytest
from pyspark.sql import functions as F

from sortfloor.plans import pipeline
from sortfloor.schemas import LOT_ANALYSIS_SCHEMA, LOT_INFO_SCHEMA, LOT_STATS_SCHEMA
from sortfloor.sources.loads import Loads, Run
from sortfloor.sources.tables import Store, read_die_export, read_table

TABLES = {"lot_info": LOT_INFO_SCHEMA, "lot_stats": LOT_STATS_SCHEMA, "lot_analysis": LOT_ANALYSIS_SCHEMA}
STEPS = ["new_dies", "lot_data", "lot_stats", "lot_analysis", "lot_info", "commit"]


@pytest.fixture(scope="module")
def batches(spark, sf0001):
    """Two exports of one lot each, and limits from before."""
    export = read_die_export(spark, sf0001).where("begintimestamp is not null and endtimestamp is not null").cache()
    lots = [r["lot"] for r in export.groupBy("lot").count().orderBy("count", "lot").limit(2).collect()]
    return [export.where(F.col("lot") == lot) for lot in lots], read_table(spark, sf0001, "lot_stats")


def tables(store):
    return {name: sorted(map(str, Loads(store).read(name, schema).collect())) for name, schema in TABLES.items()}


def run_both(spark, store, batches):
    (first, second), limits = batches
    return [pipeline.load(spark, batch, store, seed_limits=limits) for batch in (first, second)]


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory, batches):
    store = Store(spark, str(tmp_path_factory.mktemp("clean")))
    assert run_both(spark, store, batches) == [1, 2]
    return tables(store)


@pytest.mark.parametrize("step", STEPS)
def test_a_load_that_stopped_can_be_run_again(spark, tmp_path, monkeypatch, batches, clean, step):
    (first, second), limits = batches
    store = Store(spark, str(tmp_path))
    pipeline.load(spark, first, store, seed_limits=limits)
    before = tables(store)

    def stop(self, *args):
        if step == "commit" or args[1] == step:
            raise OSError("stopped")
        return write(self, *args)

    write = Run.write
    with monkeypatch.context() as m:
        m.setattr(Run, "commit" if step == "commit" else "write", stop)
        with pytest.raises(OSError):
            pipeline.load(spark, second, store, seed_limits=limits)
    assert tables(store) == before
    assert pipeline.load(spark, second, store, seed_limits=limits) == 2
    assert tables(store) == clean
    # A finished load has no new dies; done again, it replaces its rows.
    assert pipeline.load(spark, second, store, seed_limits=limits) is None
    assert pipeline.load(spark, second, store, seed_limits=limits, task=2) == 2 and tables(store) == clean


def test_only_one_of_two_attempts_takes_a_place_in_the_journal(spark, tmp_path, monkeypatch):
    loads = Loads(Store(spark, str(tmp_path)))
    one, other = loads.start(1), loads.start(1)
    one.commit()
    # The other attempt looked before the first one had committed.
    monkeypatch.setattr("sortfloor.sources.loads.path_exists", lambda *_: False)
    with pytest.raises(FileExistsError):
        other.commit()
    monkeypatch.undo()
    assert loads.runs() == {1: one.name}


def test_load_and_report(spark, sf001):
    report = pipeline.load_and_report(spark, sf001)
    rows = report.collect()
    assert sorted(map(str, rows)) == sorted(map(str, pipeline.load_and_report(spark, sf001).collect()))
    keys = {(r.product_type, r.lot, r.wafer, r.insertion, r.sbin) for r in rows}
    assert len(keys) == len(rows) and all(r.sbin == 0 or r.offset < 0 for r in rows)
    assert any(r.retest for r in rows if r.sbin) and any(r.wafer_signature for r in rows)
