"""Explicit schemas and readers for every input table.

Every table is read with its declared schema, never inferred. Tables whose rows may repeat are
deduplicated on their key: rows equal in the key are identical, so one copy is kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
L = T.LongType()

PERSON = T.StructType([T.StructField("name", S), T.StructField("email", S), T.StructField("date", TS)])
FILE_ENTRY = T.StructType(
    [T.StructField("path", S), T.StructField("operation", S), T.StructField("content", T.BinaryType())]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "catalog_responses": _schema(("source_url", S), ("fetched_at", TS), ("http_status", T.IntegerType()), ("body", S)),
    "data_payloads": _schema(
        ("url", S), ("fetched_at", TS), ("http_status", T.IntegerType()), ("content", T.BinaryType())
    ),
    "ingest_targets": _schema(
        ("target_id", L), ("source_url", S), ("repo", S), ("branch", S), ("data_dir", S), ("file_prefix", S),
        ("pointer_template", S),
    ),
    "repos": _schema(("repo", S), ("default_branch", S), ("created_at", TS), ("description", S)),
    "refs": _schema(("repo", S), ("ref", S), ("head_sha", S), ("updated_at", TS)),
    "commits": _schema(
        ("commit_sha", S), ("repo", S), ("parent_sha", S), ("generation", L), ("message", S), ("author", PERSON),
        ("committer", PERSON),
    ),
    "file_changes": _schema(("repo", S), ("commit_sha", S), ("path", S), ("mode", S), ("blob_sha", S)),
    "blobs": _schema(("blob_sha", S), ("size", L), ("content", T.BinaryType())),
    "pull_requests": _schema(
        ("repo", S), ("number", L), ("head_repo", S), ("head_branch", S), ("head_sha", S), ("base_branch", S),
        ("base_sha", S), ("title", S), ("state", S), ("created_at", TS), ("url", S),
    ),
    "write_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("repo", S), ("action", S), ("branch", S), ("base_branch", S),
        ("path", S), ("content", T.BinaryType()), ("expected_sha", S), ("files", T.ArrayType(FILE_ENTRY)),
        ("message", S), ("author_name", S), ("author_email", S), ("title", S),
    ),
    "file_lookups": _schema(
        ("lookup_id", L), ("requested_at", TS), ("repo", S), ("kind", S), ("ref", S), ("path", S)
    ),
}

# Key of each table; rows equal in these columns are copies of one row.
KEYS: dict[str, list[str]] = {
    "catalog_responses": ["source_url", "fetched_at"],
    "data_payloads": ["url", "fetched_at"],
    "ingest_targets": ["target_id"],
    "repos": ["repo"],
    "refs": ["repo", "ref"],
    "commits": ["commit_sha"],
    "file_changes": ["commit_sha", "path"],
    "blobs": ["blob_sha"],
    "pull_requests": ["repo", "number"],
    "write_requests": ["request_id"],
    "file_lookups": ["lookup_id"],
}


def read_table(spark: SparkSession, tables_dir: str, name: str, dedupe: bool = True) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its explicit schema, one row per key."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.dropDuplicates(KEYS[name]) if dedupe else df


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its schema, repeated rows kept."""
    return read_table(spark, tables_dir, name, dedupe=False)


# Tables of the history in which a new row takes the place of the one with its key.
KEYED = ("refs", "pull_requests", "repos")


def override(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of a keyed table after ``new`` ones; a ref without a commit is deleted."""
    rows = old.join(new.select(*KEYS[table]), KEYS[table], "left_anti").unionByName(new.select(*old.columns))
    return rows.where("head_sha IS NOT NULL") if table == "refs" else rows


@dataclass(frozen=True)
class History:
    """The file history: repositories, refs, commits, file changes, blobs and pull requests.

    A plain holder of DataFrames; writers return a new ``History`` and change nothing in place.
    ``added`` holds the rows that writers added to it, by table, which is all that has to be stored.
    """

    repos: DataFrame
    refs: DataFrame
    commits: DataFrame
    file_changes: DataFrame
    blobs: DataFrame
    pull_requests: DataFrame
    added: dict[str, DataFrame] = field(default_factory=dict)

    TABLES = ("repos", "refs", "commits", "file_changes", "blobs", "pull_requests")

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "History":
        return cls(*(read_table(spark, tables_dir, t) for t in cls.TABLES))

    def replace(self, **tables: DataFrame) -> "History":
        """The same history with other DataFrames for some tables."""
        return replace(self, **tables)

    def add(self, **rows: DataFrame) -> "History":
        """The history after new rows.

        In ``refs``, ``pull_requests`` and ``repos`` a row replaces the one with its key, and a ref with a
        null ``head_sha`` deletes it. Rows of the other tables must be new.
        """
        tables, added = {}, dict(self.added)
        for table, new in rows.items():
            old = getattr(self, table)
            tables[table] = override(table, old, new) if table in KEYED else old.unionByName(new.select(*old.columns))
            if table not in added:
                added[table] = new
            elif table in KEYED:
                earlier = added[table].join(new.select(*KEYS[table]), KEYS[table], "left_anti")
                added[table] = earlier.unionByName(new.select(*earlier.columns))
            else:
                added[table] = added[table].unionByName(new)
        return replace(self, added=added, **tables)
