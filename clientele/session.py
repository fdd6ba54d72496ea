"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write reliable checkpoints and scratch tables below it, so a lost
    executor never loses work that a later stage needs. The folder must be
    on storage every executor can reach; it is never chosen here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that checkpoint"
        )
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder for one table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def result_path(spark: SparkSession, name: str) -> str:
    """Where the current version of a result table lies; each run replaces it."""
    return f"{checkpoint_root(spark)}/results/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used before a table is read by several actions (statistics, model
    fitting, reports), so the expensive aggregation behind it runs once and
    survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
