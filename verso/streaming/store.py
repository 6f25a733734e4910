"""Versioned Parquet stores for streaming jobs.

A store is a folder of versions ``v=<n>``; each version is a complete table written in
overwrite mode, and a version counts once its ``_SUCCESS`` marker exists. A micro-batch writes
version ``batch_id + 1`` from the newest complete version below it, so a replayed batch
rewrites the same version from the same input and nothing is applied twice. Readers take the
newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """The newest complete version (optionally below ``below``), or an empty table."""
    vs = [v for v in versions(spark, root) if below is None or v < below]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={vs[-1]}")


def write_version(df: DataFrame, root: str, version: int) -> DataFrame:
    path = f"{root}/v={version}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
