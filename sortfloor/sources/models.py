"""Saved models and the model registry of a store.

A registered model is a folder of artefacts -- the fitted vote model, its
scaler and its feature header -- plus one registry row per artefact, named
``{stem}_VC_model.sav``, ``{stem}_scaler.sav`` and ``{stem}_training_header.csv``.
The artefacts are written first and the registry rows appended only when
they are complete, so a reader never finds a row without its artefact.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortfloor.functions.columns import model_key
from sortfloor.operators.classifiers import VoteModel
from sortfloor.operators.registry import HEADER_SUFFIX, MODEL_SUFFIX, SCALER_SUFFIX
from sortfloor.sources.tables import Store, read_text, write_text

REGISTRY_SCHEMA = T.StructType([
    T.StructField("typ", T.StringType()), T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("path", T.StringType()), T.StructField("model_type", T.StringType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("training_date", T.DateType()),
    T.StructField("product_type", T.StringType()), T.StructField("tp_version", T.StringType()),
    T.StructField("feature_columns", T.ArrayType(T.StringType())),
])


# Appends to one Parquet folder from concurrent jobs would share its
# temporary folder, so registrations of one process are serialised.
_REGISTRY_LOCK = threading.Lock()


def registry(store: Store) -> DataFrame:
    spark = store.spark
    if not store.exists("model_registry"):
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(store.path("model_registry"))


def register(store: Store, model: VoteModel, stem: str, model_type: str, accuracy: float,
             product: str | None, version: str | None, metrics: dict | None = None,
             extras: dict | None = None) -> DataFrame:
    """Save ``model`` (and any ``extras`` tables, such as its held-out
    predictions) under a new folder and append its three registry rows;
    returns the rows added."""
    spark = store.spark
    folder = f"{store.path('models')}/{stem}-{uuid.uuid4().hex}"
    model.save(f"{folder}/model")
    for name, df in (extras or {}).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    write_text(spark, f"{folder}/scaler/scaler.json", json.dumps({"mean": model.mean, "std": model.std}))
    write_text(spark, f"{folder}/header/header.csv", ";".join(model.feature_names))
    write_text(spark, f"{folder}/metrics.json", json.dumps(metrics or {}))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [
        (stem + MODEL_SUFFIX, now, f"{folder}/model", model_type, accuracy, now.date(), product, version, None),
        (stem + SCALER_SUFFIX, now, f"{folder}/scaler", model_type, accuracy, now.date(), product, version, None),
        (stem + HEADER_SUFFIX, now, f"{folder}/header", model_type, accuracy, now.date(), product, version,
         list(model.feature_names)),
    ]
    added = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    with _REGISTRY_LOCK:
        added.coalesce(1).write.mode("append").parquet(store.path("model_registry"))
    return added


def program_stem() -> Column:
    """The stem of the artefact names of a product and program revision."""
    return model_key("product_type", "testprgrev")


def program_model_name() -> Column:
    return F.concat(program_stem(), F.lit(MODEL_SUFFIX))


def register_programs(store: Store, models: DataFrame, model_type: str, folder: str) -> None:
    """Save the models of many programs in one folder and append three registry rows for each.

    `models` are rows of `operators.grouped.train_groups` with a `part` and the
    program's `test_accuracy`.  Everything stays in Spark, so the number of programs has no bound.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    keyed = models.withColumn("stem", program_stem())
    keys = ["product_type", "testprgrev", "part"]
    parts = {"model": ["rows", "labels", "model"], "scaler": ["mean", "std"], "header": ["feature_columns"]}
    for name, columns in parts.items():
        keyed.select("stem", F.lit(name).alias("artefact"), *keys, *columns).write.mode("append").partitionBy("stem", "artefact").parquet(folder + "/programs")
    endings = {"model": MODEL_SUFFIX, "scaler": SCALER_SUFFIX, "header": HEADER_SUFFIX}
    programs = keyed.where("part = -1")
    rows = [programs.select(
        F.concat("stem", F.lit(ending)).alias("typ"), F.lit(now).cast("timestamp_ntz").alias("datetime"),
        F.concat(F.lit(f"{folder}/programs/stem="), "stem", F.lit(f"/artefact={name}")).alias("path"), F.lit(model_type).alias("model_type"),
        F.coalesce("test_accuracy", F.lit(0.0)).alias("accuracy"), F.lit(now.date()).alias("training_date"), "product_type",
        F.regexp_replace("testprgrev", r"\.", "").alias("tp_version"),
        (F.col("feature_columns") if name == "header" else F.lit(None).cast("array<string>")).alias("feature_columns"),
    ) for name, ending in endings.items()]
    with _REGISTRY_LOCK:
        rows[0].union(rows[1]).union(rows[2]).coalesce(1).write.mode("append").parquet(store.path("model_registry"))


def load_programs(spark: SparkSession, folder: str) -> DataFrame:
    """The models of `register_programs`, each with its scaler, labels and feature names."""
    keys = ["product_type", "testprgrev", "part"]
    read = lambda name, *columns: spark.read.option("basePath", f"{folder}/programs").parquet(f"{folder}/programs/stem=*/artefact={name}").select(*keys, *columns)
    return read("model", "rows", "labels", "model").join(read("scaler", "mean", "std"), keys).join(read("header", "feature_columns"), keys)


def newest(store: Store, model_type: str, tag: str | None = None) -> dict | None:
    """Registry row (as a dict) of the newest ``_VC_model.sav`` of a type,
    optionally only among paths containing ``tag``."""
    r = registry(store).where((F.col("model_type") == model_type) & F.col("typ").endswith(MODEL_SUFFIX))
    if tag:
        r = r.where(F.col("path").contains(tag))
    row = r.orderBy(F.col("datetime").desc(), F.col("path").desc()).first()
    return None if row is None else row.asDict()


_LOADED: dict[str, VoteModel] = {}


def load_model(path: str) -> VoteModel:
    """Load a registered model; registered artefacts never change, so each
    path is read from storage once per process."""
    with _REGISTRY_LOCK:
        if path not in _LOADED:
            _LOADED[path] = VoteModel.load(path)
        return _LOADED[path]


def load_scaler(store: Store, path: str) -> dict:
    return json.loads(read_text(store.spark, f"{path}/scaler.json"))


def load_header(store: Store, path: str) -> list[str]:
    return read_text(store.spark, f"{path}/header.csv").split(";")


def load_extra(store: Store, model_path: str, name: str) -> DataFrame:
    return store.spark.read.parquet(model_path.rsplit("/", 1)[0] + f"/{name}")


def load_metrics(store: Store, model_path: str) -> dict:
    text = read_text(store.spark, model_path.rsplit("/", 1)[0] + "/metrics.json")
    return json.loads(text) if text else {}
