"""Load-side operators: typing raw die exports, finding dies the load
history already covers, and summarising a load in the history's layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortfloor.functions.columns import parse_measure, parse_time, product_code, test_mode
from sortfloor.schemas import LOT_INFO_COLUMNS, MEASUREMENTS

HISTORY_KEYS = ["product_type", "lot", "test_mode", "test_program"]


def with_load_keys(export: DataFrame) -> DataFrame:
    """Add the history keys and parsed times to raw export rows."""
    return export.withColumns({
        "product_type": product_code("producttype"),
        "test_mode": test_mode(),
        "test_program": F.col("testprgname"),
        "begin_ts": parse_time("begintimestamp"),
        "end_ts": parse_time("endtimestamp"),
    })


def clean_dies(export: DataFrame) -> DataFrame:
    """Typed die records: product code, insertion, test mode, parsed times
    and one double per measurement (unparsable text becomes null)."""
    keyed = with_load_keys(export)
    return keyed.select(
        "lot", "wafer", "product_type", F.col("measstep").alias("insertion"), "test_mode",
        "testprgname", "testprgrev", "begin_ts", "end_ts", "site_no", "sbin", "hbin", "x", "y",
        *[parse_measure(m).alias(m) for m in MEASUREMENTS],
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Non-null count of every column in one pass, and whether a load keeps it.

    Empty text counts as a value.  The result has one row per column, built
    from a single aggregate row with ``stack`` so the table is scanned once.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    pairs = ", ".join(f"'{c}', {i + 1}, c{i}" for i, c in enumerate(df.columns))
    return (counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, position, non_null)")
            .select(F.col("column_name").cast("string"), F.col("position").cast("int"),
                    F.col("non_null").cast("bigint"), (F.col("non_null") > 0).alias("kept")))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null in every row (one aggregation pass)."""
    row = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if row[f"c{i}"] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def covered_condition(dies: DataFrame, history: DataFrame) -> Column:
    """Same product, lot, test mode and program, and the die's time window
    inside the history row's window."""
    return reduce(lambda a, b: a & b, [dies[k] == history[k] for k in HISTORY_KEYS]) & (
        dies["begin_ts"] >= history["begin_timestamp"]) & (dies["end_ts"] <= history["end_timestamp"])


def uncovered_dies(export: DataFrame, history: DataFrame) -> DataFrame:
    """Export rows no history window covers, with load keys added.

    An anti join on the four equality keys with the time containment as a
    residual condition: Spark picks a hash or merge join on the keys and
    never a nested loop.  Null times fail the comparison and so stay, as do
    rows only partly inside a window and repeated rows.
    """
    dies = with_load_keys(export)
    hist = history.select(*HISTORY_KEYS, "begin_timestamp", "end_timestamp").where(
        F.col("end_timestamp").isNotNull())
    return dies.join(hist, covered_condition(dies, hist), "left_anti")


def new_records(export: DataFrame, history: DataFrame) -> DataFrame:
    return uncovered_dies(export, history).select(
        "lot", "wafer", "product_type", "test_mode", "testprgname", "begintimestamp", "endtimestamp",
        "site_no", "x", "y", "sbin", "hbin")


def next_task_id(history: DataFrame) -> DataFrame:
    """One row: the largest task id + 1, or 1 for an empty history."""
    return history.agg((F.coalesce(F.max("task_id"), F.lit(0)) + 1).cast("bigint").alias("task_id"))


def summarise_load(dies: DataFrame) -> DataFrame:
    """One row per product, lot, test mode and program with the earliest
    begin and latest end; ``dies`` must carry the load keys."""
    return dies.groupBy(*HISTORY_KEYS).agg(
        F.min("begin_ts").alias("begin_timestamp"),
        F.max("end_ts").alias("end_timestamp"),
        F.count(F.lit(1)).alias("dies"),
    ).withColumn("package", F.lit("wafer"))


def lot_summary(export: DataFrame) -> DataFrame:
    s = summarise_load(with_load_keys(export))
    return s.select("product_type", "lot", "package", "test_mode", "test_program",
                    "begin_timestamp", "end_timestamp", "dies")


def history_rows(dies: DataFrame, task_id: Column) -> DataFrame:
    """The history rows a load appends for its new dies."""
    s = summarise_load(dies).withColumn("task_id", task_id.cast("bigint"))
    return s.select(*LOT_INFO_COLUMNS)


def latest_task(history: DataFrame) -> DataFrame:
    """History rows of the newest task (a semi join on the one-row maximum)."""
    newest = history.agg(F.max("task_id").alias("task_id"))
    return history.join(newest, "task_id", "left_semi").select(*LOT_INFO_COLUMNS)


def quarantine_reason(df: DataFrame) -> Column:
    begin, end = parse_time("begintimestamp"), parse_time("endtimestamp")
    return (F.when(F.col("sbin").isNull() | F.col("hbin").isNull(), F.lit("no_bin"))
            .when(F.col("wafer").isNull() | (F.col("wafer") == "") | F.col("site_no").isNull()
                  | F.col("x").isNull() | F.col("y").isNull(), F.lit("no_position"))
            .when(begin.isNull() | end.isNull(), F.lit("bad_time"))
            .when(end < begin, F.lit("time_order")))


def split_quarantine(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that pass every check, unchanged; rows set aside with a reason)."""
    tagged = export.withColumn("_reason", quarantine_reason(export))
    passed = tagged.where(F.col("_reason").isNull()).drop("_reason")
    held = tagged.where(F.col("_reason").isNotNull()).select(
        F.col("_reason").alias("reason"), "lot", "wafer", "measstep", "site_no", "x", "y", "sbin", "hbin",
        "begintimestamp", "endtimestamp")
    return passed, held


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and largest first-column value of each table, as text.

    Each table contributes one aggregate over its first column only, so the
    scans read a single column.
    """
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        dtype = df.schema[first].dataType
        mx = F.max(F.col(first))
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            text = mx.cast("string")
        elif isinstance(dtype, T.StringType):
            text = mx
        else:
            text = mx.cast("string")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), text.alias("max_first")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
            F.lit(first).alias("first_column"), F.col("max_first")))
    return reduce(DataFrame.unionByName, parts)
