"""The model registry: one row per stored artefact, named
``{product}_{revision without dots}_{artifact}``; pattern models start
with ``PR_``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortfloor.functions.columns import model_key

REGISTRY_COLUMNS = ["typ", "datetime", "path", "model_type", "accuracy", "training_date", "product_type",
                    "tp_version", "feature_columns"]
MODEL_SUFFIX = "_VC_model.sav"
SCALER_SUFFIX = "_scaler.sav"
HEADER_SUFFIX = "_training_header.csv"


def latest_models(registry: DataFrame) -> DataFrame:
    """Newest row per artefact name, pattern models left out; ties on time
    go to the smallest path."""
    w = Window.partitionBy("typ").orderBy(F.col("datetime").desc(), F.col("path").asc())
    r = registry.where(~F.col("typ").startswith("PR")).withColumn("_rn", F.row_number().over(w))
    return r.where(F.col("_rn") == 1).select(*REGISTRY_COLUMNS)


def key_parts(registry: DataFrame) -> DataFrame:
    """Product, test-program version and artefact parts of each name."""
    parts = F.split(F.col("typ"), "_", 3)
    n = F.size(parts)
    return registry.select(
        "path", "typ",
        F.when(n >= 2, parts[0]).alias("key_product"),
        F.when(n >= 3, parts[1]).alias("key_version"),
        F.when(n >= 3, parts[2]).alias("key_artifact"))


def model_history(registry: DataFrame) -> DataFrame:
    """Models of each product and version, newest training first."""
    w = Window.partitionBy("product_type", "tp_version").orderBy(
        F.col("training_date").desc(), F.col("datetime").desc(), F.col("path").asc())
    r = registry.where(F.col("product_type").isNotNull() & F.col("tp_version").isNotNull())
    return r.select("product_type", "tp_version", "typ", "model_type", "accuracy", "training_date",
                    F.row_number().over(w).cast("int").alias("rank"))


def newest_retest_key(registry: DataFrame) -> str | None:
    """Key (text before the second ``_``) of the newest non-pattern row; ties
    on time go to the smallest name.  A one-row driver-side scalar."""
    row = registry.where(~F.col("typ").startswith("PR")).orderBy(
        F.col("datetime").desc(), F.col("typ").asc()).select(
        F.substring_index("typ", "_", 2).alias("k")).first()
    return None if row is None else row["k"]


def resolve_model(pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """The model key of each (product_type, testprgrev): its own when a
    ``_VC_model.sav`` artefact is registered, else the newest model's."""
    keyed = pairs.select("product_type", "testprgrev").distinct().withColumn(
        "_key", model_key("product_type", "testprgrev"))
    models = registry.where(F.col("typ").endswith(MODEL_SUFFIX)).select(
        F.expr(f"substring(typ, 1, length(typ) - {len(MODEL_SUFFIX)})").alias("_key")).distinct() \
        .withColumn("_hit", F.lit(True))
    fallback = newest_retest_key(registry)
    j = keyed.join(models, "_key", "left")
    hit = F.col("_hit").isNotNull()
    mk = F.when(hit, F.col("_key")).otherwise(F.lit(fallback))
    j = j.withColumn("model_key", mk)
    pos = F.instr(F.col("model_key"), "_")
    return j.select(
        "product_type", "testprgrev", "model_key",
        F.substring_index("model_key", "_", 1).alias("model_product"),
        F.when(pos > 0, F.expr("substring(model_key, instr(model_key, '_') + 1)")).alias("model_tp_version"),
        (~hit).alias("fallback"))


def headers(registry: DataFrame) -> DataFrame:
    """Feature header of each model key: the newest ``_training_header.csv``
    row (ties: smallest path)."""
    w = Window.partitionBy("typ").orderBy(F.col("datetime").desc(), F.col("path").asc())
    h = registry.where(F.col("typ").endswith(HEADER_SUFFIX)).withColumn("_rn", F.row_number().over(w))
    return h.where(F.col("_rn") == 1).select(
        F.expr(f"substring(typ, 1, length(typ) - {len(HEADER_SUFFIX)})").alias("model_key"), "feature_columns")
