"""What past months would have flagged, had every month been one load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortfloor.functions.columns import parse_time, round5
from sortfloor.operators import yields
from sortfloor.plans.load import store_for
from sortfloor.session import checkpointed
from sortfloor.sources.tables import read_die_export, read_table

LIMIT = ["scope", "insertion", "sbin"]


def replay(dies: DataFrame, limits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(yields of every month with their limits, limit table that every month left).

    A month's yields are held to the limits of the month with dies before it; the
    first month's to `limits`.  Months do not wait for each other: a month's new limits come from
    its own dies alone, and only an engineer's override is handed on.  It lasts
    as long as its bin occurs in every month, which counting those months tells.
    Inside, the product column also holds the number of the month, so that
    one pass works out all months.
    """
    dated = dies.withColumn("month", F.trunc(parse_time("begintimestamp"), "month")).where("month is not null")
    keys = ["product_type", "lot", "wafer", "site", "insertion", "sbin", "hbin"]
    counts = yields.die_keys(dated, "month").groupBy("month", *keys).agg(F.count("*").alias("qty")).transform(checkpointed)
    # A few rows, one for each month.
    months = counts.select("month").distinct().withColumn("number", F.row_number().over(Window.orderBy("month")))
    product = lambda number: F.struct(number.alias("number"), F.col("product_type").alias("code"))
    counts = counts.join(F.broadcast(months), "month").withColumn("product_type", product(F.col("number"))).drop("month", "number")
    rows = yields.roll_up(counts, rounded=False)

    left = yields.rebuild_limits(rows, None).drop("custom_ub").withColumns({"number": F.col("product_type.number"), "product_type": F.col("product_type.code")})
    overrides = limits.where("custom_ub is not null").groupBy("product_type", *LIMIT).agg(round5(F.max("custom_ub")).alias("_custom"))
    present = F.row_number().over(Window.partitionBy("product_type", *LIMIT).orderBy("number"))
    left = left.withColumn("_present", present).join(overrides, ["product_type", *LIMIT], "left")
    left = left.withColumn("custom_ub", F.when(F.col("_present") == F.col("number"), F.col("_custom"))).transform(checkpointed)

    columns = ["product_type", *LIMIT, "min_ub", "custom_ub"]
    first = limits.withColumn("product_type", product(F.lit(1))).select(*columns)
    later = left.withColumn("product_type", product(F.col("number") + 1)).select(*columns)
    held = yields.attach_limit(rows, first.unionByName(later)).withColumn("number", F.col("product_type.number")).join(F.broadcast(months), "number")
    judged = held.select(
        "month", "scope", F.col("product_type.code").alias("product_type"), "lot", "wafer", "site", "insertion", "sbin", "hbin", "qty",
        round5("yield").alias("yield"), round5("limit").alias("limit"), round5(F.col("limit") - F.col("yield")).alias("offset"))
    return judged, left.join(F.broadcast(months), "number").select("month", *limits.columns)


def replay_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month's yields against the limits that the months before it left.

    The limit table of each month is written to the store's `limit_history`."""
    judged, left = replay(read_die_export(spark, base_dir), read_table(spark, base_dir, "lot_stats"))
    store_for(spark, base_dir).replace(left, "limit_history", ["month"])
    return judged
