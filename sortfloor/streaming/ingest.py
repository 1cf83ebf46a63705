"""Incremental loading of die exports as they arrive.

A file-arrival stream over a folder of exports; every micro-batch becomes
one load task.  Per batch, in order:

1. the history is the seed history plus every task the stream committed;
   the next task id is its largest id + 1;
2. a marker ``epoch -> task id`` is written before anything else, so a batch
   replayed after a failure reuses its task id and sees the history as it
   stood before its first attempt; markers lie with the stream's checkpoint,
   as a new checkpoint counts its batches from 0 again;
3. the batch's new dies (not covered by that history) are written to the
   task's partition of ``new_dies``, its yields to ``lot_data`` when asked,
   and its history rows to ``lot_info`` last;
4. a batch with no new die writes nothing and uses no task id.

Partition overwrite per task makes every write idempotent, and the stream's
checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.operators import ingest
from sortfloor.plans.load import LOT_DATA_COLUMNS, lot_data_rows, store_for
from sortfloor.schemas import DIE_EXPORT_SCHEMA, LOT_INFO_COLUMNS, LOT_INFO_SCHEMA
from sortfloor.session import checkpointed
from sortfloor.sources.tables import Store, read_export_csv, read_table, read_text, write_text

#: What Spark lists of each file.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class IncrementalLoad:
    """Load tasks from a stream of export files into ``store``."""

    def __init__(self, spark: SparkSession, store: Store, seed_history: DataFrame,
                 limits: DataFrame | None = None, name: str = "incremental"):
        self.spark, self.store, self.name = spark, store, name
        self.seed = seed_history.select(*LOT_INFO_COLUMNS)
        self.limits = limits
        self.markers = f"{store.path('stream_epochs')}/{name}"

    def _marker(self, epoch: int) -> str:
        return f"{self.markers}/{epoch}"

    def history(self, before_task: int | None = None) -> DataFrame:
        h = self.seed
        if self.store.exists("lot_info"):
            stored = self.spark.read.schema(LOT_INFO_SCHEMA).parquet(self.store.path("lot_info"))
            h = h.unionByName(stored.select(*LOT_INFO_COLUMNS))
        if before_task is not None:
            h = h.where(F.col("task_id") < before_task)
        return h

    def apply(self, batch: DataFrame, epoch: int) -> None:
        marker = read_text(self.spark, self._marker(epoch))
        if marker:
            task = int(marker.strip())
            history = self.history(before_task=task)
        else:
            history = self.history()
            task = int(ingest.next_task_id(history).first()["task_id"])
        dies = ingest.uncovered_dies(batch, history).withColumn("task_id", F.lit(task).cast("bigint"))
        dies = dies.transform(checkpointed)
        if dies.isEmpty():
            return
        if not marker:
            write_text(self.spark, self._marker(epoch), str(task))
        self.store.write_task_partition(ingest.drop_empty_columns(dies), "new_dies")
        if self.limits is not None:
            rows = lot_data_rows(dies.drop("product_type", "task_id"), self.limits, task)
            self.store.write_task_partition(rows, "lot_data")
        self.store.write_task_partition(ingest.history_rows(dies, F.lit(task)), "lot_info")

    def run(self, folder: str, checkpoint: str, file_format: str = "parquet", files_per_batch: int = 1):
        """Process every file that has arrived, one batch per
        ``files_per_batch`` files, and stop.

        Text exports may list their columns in any order: a batch names its
        files, and each is read by its own header."""
        self.markers = f"{checkpoint.rstrip('/')}/load_tasks"
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if file_format == "csv":
            stream = reader.format("binaryFile").schema(FILE_SCHEMA).load(folder).select("path")
            step = lambda df, epoch: self.apply(read_export_csv(self.spark, [r["path"] for r in df.collect()]), epoch)
        else:
            stream, step = reader.schema(DIE_EXPORT_SCHEMA).parquet(folder), self.apply
        q = (stream.writeStream.foreachBatch(step)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
        return q

    def appended_history(self) -> DataFrame:
        if not self.store.exists("lot_info"):
            return self.spark.createDataFrame([], LOT_INFO_SCHEMA)
        return self.spark.read.schema(LOT_INFO_SCHEMA).parquet(self.store.path("lot_info")).select(
            *LOT_INFO_COLUMNS)

    def appended_yields(self) -> DataFrame:
        if not self.store.exists("lot_data"):
            return self.spark.createDataFrame([], "task_id bigint, scope string, product_type string, "
                                              "lot string, wafer string, site int, insertion string, sbin int, "
                                              "hbin int, qty bigint, yield double, offset double")
        return self.spark.read.parquet(self.store.path("lot_data")).select(*LOT_DATA_COLUMNS)


def stream_table(spark: SparkSession, base_dir: str, with_yields: bool) -> IncrementalLoad:
    """Load the folder's die export as a new stream; the table is read where it lies."""
    run = f"{store_for(spark, base_dir).root}/stream-{uuid.uuid4().hex}"
    limits = read_table(spark, base_dir, "lot_stats") if with_yields else None
    loader = IncrementalLoad(spark, Store(spark, f"{run}/tables"), read_table(spark, base_dir, "lot_info"), limits)
    # A stream takes a single file only by a pattern.  All files that are there
    # form one batch, so the result equals a batch load.
    loader.run(f"{base_dir}/die_export.parque[t]", f"{run}/checkpoint", files_per_batch=1_000_000)
    return loader


def incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows that the stream over die_export appends."""
    return stream_table(spark, base_dir, with_yields=False).appended_history()


def incremental_yield_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lot, wafer and site yields that the stream over die_export appends."""
    return stream_table(spark, base_dir, with_yields=True).appended_yields()
