"""Session helpers: the shared folders a job writes to.

On a cluster ``spark.checkpoint.dir`` names a shared folder; it is read from the session and
never replaced. Where it is unset (local runs, tests) a folder under the warehouse directory is
used, which is also shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one under the warehouse when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{_warehouse(spark)}/_verso_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def output_dir(spark: SparkSession) -> str:
    """Folder for tables a job writes: ``verso.output.dir`` or the warehouse."""
    return spark.conf.get("verso.output.dir", None) or f"{_warehouse(spark)}/verso"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the output folder for one run of a job."""
    return f"{output_dir(spark)}/{name}/{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Used between the steps of iterative jobs so that plans do not grow with the number of
    iterations and a lost executor recomputes from the checkpoint, not from the start.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the checkpoint folder and continue from that table.

    Like ``cut``, but ``df`` is computed once, and the plan goes on with the table's true size. Spark
    estimates a join by the product of its inputs, and a checkpoint keeps that estimate: over the steps of
    an iterative job it grows beyond all bounds, and planning with it. The table stays in the folder.
    """
    folder = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
