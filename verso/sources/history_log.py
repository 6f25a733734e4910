"""The history as a log: every write adds a batch of new rows, and stored rows are never copied.

A log is a folder with one table per kind of row, each in parts ``batch=<n>``:

    <root>/blobs/batch=1, <root>/commits/batch=1, ..., <root>/refs/batch=1

A batch holds only the tables that it adds to. Its refs are written last, always, and the batch counts
once they are complete. So readers never see half a batch, and what a stopped run leaves behind is
ignored. Refs and pull requests are rows of a key: the latest batch with the key decides, and a ref
without a commit is a deleted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import KEYS, KEYED, SCHEMAS, History, override

ORDER = ("blobs", "commits", "file_changes", "pull_requests", "repos", "refs")


def batches(spark: SparkSession, folder: str, prefix: str = "batch=") -> dict[int, bool]:
    """Number of each part ``<prefix><n>`` of a folder, and whether its rows are completely written."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    found = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith(prefix)]
    return {int(p.getName()[len(prefix):]): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches that count, ascending."""
    return sorted(n for n, done in batches(spark, f"{root}/refs").items() if done)


def append(h: History, root: str, batch: int | None = None) -> int:
    """Write the rows that ``h`` has gained as one batch and return its number.

    Without a number the batch gets the next one that no run has used. A batch that is complete stays
    as it is.
    """
    spark = h.refs.sparkSession
    if batch is None:
        batch = 1 + max((n for t in ORDER for n in batches(spark, f"{root}/{t}")), default=0)
    elif batch in complete_batches(spark, root):
        return batch
    for table in ORDER:
        if table in h.added or table == "refs":
            rows = h.added.get(table, h.refs.limit(0))
            rows.select(*SCHEMAS[table].names).write.mode("overwrite").parquet(f"{root}/{table}/batch={batch}")
    return batch


def read(base: History, root: str, upto: int | None = None) -> History:
    """``base`` and everything that the log adds to it, optionally only up to one batch."""
    spark = base.refs.sparkSession
    counted = [n for n in complete_batches(spark, root) if upto is None or n <= upto]
    tables: dict[str, DataFrame] = {}
    for table in ORDER:
        own = sorted(set(counted) & set(batches(spark, f"{root}/{table}")))
        if not own:
            continue
        schema = T.StructType([*SCHEMAS[table].fields, T.StructField("batch", T.IntegerType())])
        parts = [f"{root}/{table}/batch={n}" for n in own]
        rows = spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*parts)
        if table in KEYED:
            latest = rows.groupBy(*KEYS[table]).agg(F.max_by(F.struct(*SCHEMAS[table].names), "batch").alias("row"))
            tables[table] = override(table, getattr(base, table), latest.select("row.*"))
        else:
            tables[table] = getattr(base, table).unionByName(rows.drop("batch"))
    return base.replace(**tables)
