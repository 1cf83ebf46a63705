"""Tables that a load fills together: all of its rows count, or none.

Each attempt at a load writes its rows to folders of its own
(`{table}/task_id=7/run=...`).  They count once the journal names the run, and
the journal gets its entry in one step, by renaming a finished file.  An
attempt that stops half-way therefore changes nothing: readers go on seeing the
tables of the loads before, and so does the next attempt, which comes to the
same rows.  A load that is done again replaces its earlier rows in the same way.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortfloor.sources.tables import Store, path_exists, rename_new, write_text

ENTRY = "task_id long, entry long, run string"


class Loads:
    """The journal of a store, and the tables that it covers."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.journal = f"{store.path('journal')}/entries"

    def runs(self, before: int | None = None) -> dict[int, str]:
        """The run that counts for every finished task, or for those before a task."""
        if not path_exists(self.store.spark, self.journal):
            return {}
        entries = self.store.spark.read.schema(ENTRY).json(self.journal)
        newest = entries.groupBy("task_id").agg(F.max_by("run", "entry").alias("run"))
        return {r["task_id"]: r["run"] for r in newest.collect() if before is None or r["task_id"] < before}

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All rows of finished loads; `schema` has a `task_id`."""
        runs = list(self.runs(before).items())
        return self._read(name, schema, runs)

    def read_newest(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
        """A table that each load writes anew, as the newest finished load left it; None without one."""
        runs = self.runs(before)
        return self._read(name, schema, [max(runs.items())]) if runs else None

    def _read(self, name: str, schema: T.StructType, runs: list[tuple[int, str]]) -> DataFrame:
        paths = [f"{self.store.path(name)}/task_id={task}/run={run}" for task, run in runs]
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        typed = T.StructType([f for f in schema if f.name != "task_id"] + [T.StructField("task_id", T.LongType())])
        return self.store.spark.read.schema(typed).option("basePath", self.store.path(name)).parquet(*paths).select(*schema.names)

    def start(self, task: int) -> Run:
        return Run(self, task)


class Run:
    """One attempt at a load."""

    def __init__(self, loads: Loads, task: int) -> None:
        self.loads, self.task, self.name = loads, task, uuid.uuid4().hex

    def write(self, rows: DataFrame, table: str) -> None:
        rows.drop("task_id").write.parquet(f"{self.loads.store.path(table)}/task_id={self.task}/run={self.name}")

    def commit(self) -> None:
        """Make the run's rows count, in all tables at once.

        Two attempts at the same task can't both do so unless one began after the other had ended.
        """
        spark, journal = self.loads.store.spark, self.loads.journal
        entry = 0
        while path_exists(spark, f"{journal}/task-{self.task}-{entry}.json"):
            entry += 1
        draft = f"{self.loads.store.path('journal')}/drafts/{self.name}.json"
        write_text(spark, draft, json.dumps({"task_id": self.task, "entry": entry, "run": self.name}))
        rename_new(spark, draft, f"{journal}/task-{self.task}-{entry}.json")
