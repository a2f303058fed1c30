"""Session-level helpers: shared scratch storage and reliable checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory).  In local mode a folder under the SQL warehouse stands in when
    neither is set.  On a cluster that folder may be on one machine's disk, so
    there a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_pingflow_checkpoints"
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/pingflow-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder.

    Used where one intermediate result feeds several later steps, so that a
    lost executor does not force a recomputation from the raw pings.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh scratch folder and read it back.

    Like ``cut_lineage``, for tables of many rows: repeated keys take little room,
    and later steps read only the columns that they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
