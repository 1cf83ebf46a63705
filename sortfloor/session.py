"""Session helpers: a local session for tests and tools, and the shared
storage root a job writes its tables and checkpoints to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "sortfloor.storage.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sortfloor") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    The folder named in ``spark.checkpoint.dir`` is used as it is.  Only a
    local session without one gets a fresh folder of its own, because a
    machine-local folder is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="sortfloor-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` cut from its lineage by a copy in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def storage_root(spark: SparkSession) -> str:
    """Root folder of the stored tables (lot_info, lot_data, lot_stats, ...).

    ``sortfloor.storage.dir`` wins; otherwise the tables live in the
    cluster's shared checkpoint folder.
    """
    root = spark.conf.get(STORAGE_CONF, None)
    if root:
        return root.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # The configured folder itself, not the per-application subfolder
        # Spark checkpoints into, so that stored tables and registered
        # models outlive the session.
        return f"{configured.rstrip('/')}/sortfloor-tables"
    return f"{checkpoint_dir(spark).rstrip('/')}/sortfloor-tables"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"
