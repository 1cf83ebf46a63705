"""Reading the input tables and writing the stored result tables.

Stored tables are Parquet folders under one storage root.  Tables that grow
per load (lot_info, lot_data, lot_analysis, new dies) are partitioned by
``task_id`` and written with dynamic partition overwrite, so a rerun of a task
replaces its own rows and never touches other tasks.  The limit table is
replaced as a whole by writing a new version folder and only then moving the
``CURRENT`` pointer, so readers keep seeing the previous version until the new
one is complete.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortfloor.functions.columns import parse_measure
from sortfloor.schemas import DIE_EXPORT_SCHEMA
from sortfloor.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_die_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan die_export with its declared schema (no inference)."""
    return spark.read.schema(DIE_EXPORT_SCHEMA).parquet(table_path(base_dir, "die_export"))


# Columns an export lists after the other metadata.
TRAILING_COLUMNS = ["lbin_p", "lbin_p_name", "hbin", "sbin", "site_no"]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case the column names, cut each at its first ``;`` (``vmin;V``
    becomes ``vmin``) and move the bin and site columns last.  Names that
    collide after cutting are refused rather than silently merged."""
    names = [c.split(";", 1)[0].strip().lower() for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns collide after normalising headers: {dupes}")
    renamed = df.toDF(*names)
    head = [c for c in names if c not in TRAILING_COLUMNS]
    tail = [c for c in TRAILING_COLUMNS if c in names]
    return renamed.select(*[F.col(f"`{c}`") for c in head + tail])


def conform(df: DataFrame, schema=DIE_EXPORT_SCHEMA) -> DataFrame:
    """Cast to the declared export schema; absent columns are null and
    text that does not fit a numeric column becomes null.  Columns that the
    schema does not know, such as new measurements, follow as they are."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *[F.col(f"`{c}`") for c in df.columns if c not in schema.names])


def read_export_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Comma-separated tester exports with a header, every column read as
    text, headers normalised, then cast to the declared schema.  Files with
    different headers are read separately and stacked by name."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    parts = [conform(normalize_headers(spark.read.option("header", True).option("inferSchema", False).csv(p)))
             for p in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def read_mixed_exports(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """Text exports with any measurement columns, and the measurements that
    each file brought.

    A column whose header holds ``;`` is a measurement, named by the text
    before it.  All measurements of a row go to the map ``measurements``, which
    leaves out those without a number.  Columns are matched by name; a file in
    which two names become equal is refused, and empty text becomes null.
    """
    parts, brought = [], {}
    for path in paths:
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        rows = normalize_headers(raw)
        names = sorted(c.split(";", 1)[0].strip().lower() for c in raw.columns if ";" in c)
        brought[path] = names
        found = F.array(*[F.struct(F.lit(n).alias("name"), parse_measure(F.col(f"`{n}`")).alias("value")) for n in names])
        numbers = F.filter(found, lambda m: m["value"].isNotNull()) if names else F.array().cast("array<struct<name:string,value:double>>")
        keys = [F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns if c not in names]
        parts.append(rows.select(*keys, F.map_from_entries(numbers).alias("measurements")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), brought


def read_typed_csv(spark: SparkSession, path: str, schema, sep: str = ",", encoding: str = "UTF-8",
                   header: bool = True) -> DataFrame:
    """A CSV extract read with a declared schema, separator and encoding
    (feature headers are ``;``-separated ISO-8859-1 text)."""
    return spark.read.schema(schema).option("header", header).option("sep", sep) \
        .option("encoding", encoding).csv(path)


def read_query(spark: SparkSession, base_dir: str, sql: str, args: dict | None = None,
               tables: list[str] | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name``) over the folder's tables,
    registered as temporary views under their names."""
    import os
    names = tables or sorted(f[: -len(".parquet")] for f in os.listdir(base_dir) if f.endswith(".parquet"))
    for n in names:
        read_table(spark, base_dir, n).createOrReplaceTempView(n)
    return spark.sql(sql, args=args or {})


def write_extract(df: DataFrame, path: str) -> None:
    """Write a CSV extract with a header (one folder of part files)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000,
                partitions: int | None = None) -> None:
    """Append rows to a database table over JDBC in batches of
    ``batch_size``, from at most ``partitions`` concurrent connections."""
    out = df if partitions is None else df.coalesce(partitions)
    out.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _jvm_fs(spark, path)
    fs.mkdirs(jpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system (shared storage)."""
    fs, jpath = _jvm_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename_new(spark: SparkSession, path: str, target: str) -> None:
    """Give a file its final name in one step; refuse a name that is taken."""
    fs, source = _jvm_fs(spark, path)
    named = _jvm_fs(spark, target)[1]
    fs.mkdirs(named.getParent())
    if fs.exists(named) or not fs.rename(source, named):
        raise FileExistsError(target)


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


class Store:
    """The stored tables of one deployment, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """The current version of a replaced table, or all tasks of an appended
        one with the columns that any of them has."""
        pointer = read_text(self.spark, f"{self.path(name)}/CURRENT")
        if pointer:
            return self.spark.read.parquet(f"{self.path(name)}/{pointer.strip()}")
        return self.spark.read.option("mergeSchema", True).parquet(self.path(name))

    def read_task(self, name: str, task_id: int, schema: T.StructType) -> DataFrame:
        """One task's rows of an appended table; empty if the task wrote none."""
        path = f"{self.path(name)}/task_id={task_id}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(path).withColumn("task_id", F.lit(task_id).cast("bigint"))
        return rows.select(*schema.names)

    def write_task_partition(self, df: DataFrame, name: str) -> None:
        """Append rows by ``task_id``; a task that is written again replaces
        only its own partition."""
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy("task_id")
           .parquet(self.path(name)))

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Replace a whole table: write a new version, then switch to it."""
        version = f"v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(f"{self.path(name)}/{version}")
        write_text(self.spark, f"{self.path(name)}/CURRENT", version)
        return version
