"""Locations the session names for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from ``spark.checkpoint.dir``, else from the SparkContext's checkpoint
    folder, else a folder under the warehouse (which a cluster keeps on shared
    storage).  The SparkContext is pointed at it when it has none yet.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        root = current if current else f"{warehouse_root(spark)}/_checkpoints"
        if not current and root.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Default folder for job output tables: ``<warehouse>/haulstat``."""
    return f"{warehouse_root(spark)}/haulstat"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/haulstat-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut the lineage of ``df``: write it once as Parquet under the shared checkpoint folder and read it back.

    Unlike an eager ``checkpoint()`` of an unpersisted frame, which computes it
    once to count and again to save, this computes ``df`` exactly once; a lost
    executor afterwards re-reads files instead of recomputing the plan.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    stored.scratch_folder = path
    return stored


def release(*frames: DataFrame) -> None:
    """Delete the folders behind frames that ``materialize`` returned in this run; other frames are left alone.

    Nothing may read those frames, or what was derived from them without being stored, afterwards.
    """
    for frame in frames:
        path = frame.__dict__.pop("scratch_folder", None)
        if path:
            jvm = frame.sparkSession._jvm
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(frame.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
