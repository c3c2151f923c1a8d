"""Session helpers: a tuned SparkSession, table reading and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "contactlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    UTC session time, AQE with skew-join splitting and partition coalescing,
    and no web UI.  ``shuffle_partitions`` should be sized so that one shuffle
    partition holds roughly 128-256 MiB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that stage tables, keep stream checkpoints or cut lineage write
    there, never to a machine-local temporary folder.
    """
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None  # a Spark Connect session has no SparkContext; use the setting
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/contactlake/{purpose}-{uuid.uuid4().hex}"


def new_table_name(purpose: str) -> str:
    """A catalog name that no other run uses."""
    return f"{purpose}_{uuid.uuid4().hex}"


def pack_small_files(spark: SparkSession, group_bytes: int = 128 * 1024 * 1024,
                     open_cost_bytes: int = 4 * 1024 * 1024) -> None:
    """Pack many small raw files into each read task.

    ``group_bytes`` is the target input per task; ``open_cost_bytes`` is what
    opening one file is counted as, so that thousands of tiny files do not
    each become a task.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(group_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", str(open_cost_bytes))
