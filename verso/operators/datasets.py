"""Published datasets as data: the records and columns of every data file, and what changed between versions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import date_shape_ok, utf8_text
from ..functions.csv_records import split_records
from ..sources.tables import History
from .history import Ancestry, changes_for, contents_of, live_files
from .publishing import is_data_file, name_in, parent_folder, target_heads

RECORD, FILE, MALFORMED, MISSING = "RECORD", "FILE", "MALFORMED", "MISSING_BLOB"
AT_ONCE = 10_000  # records that leave a task together
PARSED = "target_id long, path string, version string, generation long, kind string, row_no long, columns array<string>, fields array<string>"


_TEXTS = pa.list_(pa.string())
# Types of a column, narrowest first, with the test that all its values pass.
INTEGER, NUMBER = r"\A-?[0-9]+\z", r"\A-?[0-9]+(\.[0-9]+)?\z"
TYPES = {
    "integer": lambda value: value.rlike(INTEGER),
    "number": lambda value: value.rlike(NUMBER),
    "date": date_shape_ok,
}

SCHEMA = pa.schema([
    ("target_id", pa.int64()), ("path", pa.string()), ("version", pa.string()), ("generation", pa.int64()),
    ("kind", pa.string()), ("row_no", pa.int64()), ("columns", _TEXTS), ("fields", _TEXTS),
])


def live_data_files(h: History, anc: Ancestry, targets: DataFrame) -> DataFrame:
    """(target_id, path, version, blob_sha, generation) of each target's data files on its branch."""
    t = target_heads(h, targets).where(F.col("head_sha").isNotNull())
    live = live_files(changes_for(h, anc, t.select("head_sha", F.col("data_dir").alias("path")), parent_folder()))
    files = t.join(live.select("head_sha", F.col("path").alias("data_dir"), F.col("file").alias("path"), "blob_sha", "generation"),
                   ["head_sha", "data_dir"])
    name = name_in(F.col("path"), F.col("data_dir"))
    before = F.length("file_prefix")
    version = F.translate(F.substring(name, before + 1, F.length(name) - before - len(".csv")), "_", "-")
    return files.where(is_data_file(F.col("path"), F.col("data_dir"), F.col("file_prefix"))).select(
        "target_id", "path", version.alias("version"), "blob_sha", "generation"
    )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            text = row.pop("text")
            records = None if text is None else split_records(text.removeprefix("\ufeff"))
            kind = MISSING if text is None else MALFORMED if records is None else FILE
            header, *records = records or [None]
            first = {**row, "kind": kind, "row_no": 0, "columns": header, "fields": None}
            yield pa.RecordBatch.from_pylist([first], schema=SCHEMA)
            for at in range(0, len(records), AT_ONCE):
                some = records[at : at + AT_ONCE]
                yield pa.RecordBatch.from_pylist(
                    [{**first, "kind": RECORD, "row_no": at + n, "fields": f} for n, f in enumerate(some, 1)], schema=SCHEMA
                )


def parse_data_files(h: History, files: DataFrame) -> DataFrame:
    """Every data file and its records, told apart by ``kind``.

    FILE is one row per file that could be read, with its header (null without any record) and ``row_no`` 0;
    RECORD is one row per record after the header. MALFORMED and MISSING_BLOB are one row per file without records.
    """
    contents = contents_of(h, files).select("blob_sha", utf8_text("content").alias("text"))
    return files.join(contents, "blob_sha", "left").select("target_id", "path", "version", "generation", "text").mapInArrow(_parse, PARSED)


def consecutive_files(parsed: DataFrame) -> DataFrame:
    """(target_id, path, previous_path, next_path) of the readable files, in the order in which they were last set."""
    order = Window.partitionBy("target_id").orderBy("generation", "path")
    return parsed.where(F.col("kind") == FILE).select(
        "target_id", "path", F.lag("path").over(order).alias("previous_path"), F.lead("path").over(order).alias("next_path")
    )


def change_feed(parsed: DataFrame) -> DataFrame:
    """Records whose number of copies differs between a file and the one before it, with the difference.

    Each record counts once for its own file and once, negatively, for the next one. So a single
    aggregation compares all consecutive files, and records that stay add up to nothing.
    """
    files = consecutive_files(parsed)
    records = parsed.where(F.col("kind") == RECORD).select("target_id", "path", "fields")
    both = F.array(F.struct(F.col("path"), F.lit(1).alias("copies")), F.struct(F.col("next_path").alias("path"), F.lit(-1).alias("copies")))
    counted = (
        records.join(files.select("target_id", "path", "next_path"), ["target_id", "path"])
        .select("target_id", "fields", F.inline(both))
        .where(F.col("path").isNotNull())
        .groupBy("target_id", "path", "fields")
        .agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") != 0)
    )
    return counted.join(files.select("target_id", "path", "previous_path"), ["target_id", "path"]).select(
        "target_id", "path", "previous_path", "fields", "copies"
    )


def profile_columns(parsed: DataFrame) -> DataFrame:
    """One row per column of every readable file: its name, type, range, and missing and distinct values.

    A file has as many columns as its longest record; the header names them from the left. Empty and
    absent fields are missing, and the rest of the profile leaves them out. Equal values are counted
    together before anything is tested, so a column costs as much as its distinct values.
    """
    file = ["target_id", "path"]
    column = [*file, "position"]
    records = parsed.where(F.col("kind") == RECORD)
    sizes = records.groupBy(*file).agg(F.count("*").alias("records"), F.max(F.size("fields")).alias("longest"))
    width = F.greatest(F.size("columns"), F.coalesce("longest", F.lit(0)))
    columns = (
        parsed.where((F.col("kind") == FILE) & F.col("columns").isNotNull()).select(*file, "columns").join(sizes, file, "left")
        .select(*file, "columns", F.coalesce("records", F.lit(0)).alias("records"), F.explode(F.sequence(F.lit(1), width)).alias("position"))
    )
    values = records.select(*file, F.posexplode("fields").alias("at", "value")).where("value <> ''")
    values = values.groupBy(*file, (F.col("at") + 1).alias("position"), "value").agg(F.count("*").alias("copies"))
    value = F.col("value")
    number = F.when(value.rlike(NUMBER), value.try_cast("double"))
    found = values.groupBy(*column).agg(
        F.sum("copies").alias("filled"), F.count("*").alias("distinct_values"), F.min(number).alias("low"), F.max(number).alias("high"),
        *(F.bool_and(fits(value)).alias(name) for name, fits in TYPES.items()),
    )
    kind = F.coalesce(*(F.when(F.col(name), F.lit(name)) for name in TYPES), F.when(F.col("filled") > 0, F.lit("text")))
    numeric = F.col("number")  # an integer is one too
    return columns.join(found, column, "left").select(
        *file, F.col("position").cast("long").alias("position"), F.get("columns", F.col("position") - 1).alias("name"), "records",
        (F.col("records") - F.coalesce("filled", F.lit(0))).alias("missing"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), kind.alias("type"),
        F.when(numeric, F.col("low")).alias("min_number"), F.when(numeric, F.col("high")).alias("max_number"),
    )


def schema_changes(parsed: DataFrame) -> DataFrame:
    """Columns that a file and the one before it do not share, or hold at another position or with another type.

    Columns match by name, and copies of a name from left to right. A column without values has no type,
    which differs from none. As in ``change_feed``, each column counts for its own file and for the next one.
    """
    files = consecutive_files(parsed)
    copies = Window.partitionBy("target_id", "path", "name").orderBy("position")
    named = profile_columns(parsed).where("name IS NOT NULL").select(
        "target_id", "path", "name", F.row_number().over(copies).cast("long").alias("copy"), F.struct("position", "type").alias("column")
    )
    none = F.lit(None).cast("struct<position: bigint, type: string>")
    both = F.array(
        F.struct(F.col("path"), none.alias("old"), F.col("column").alias("new")),
        F.struct(F.col("next_path").alias("path"), F.col("column").alias("old"), none.alias("new")),
    )
    compared = (
        named.join(files.select("target_id", "path", "next_path"), ["target_id", "path"])
        .select("target_id", "name", "copy", F.inline(both))
        .groupBy("target_id", "path", "name", "copy")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    changed = old.isNull() | new.isNull() | (old["position"] != new["position"]) | (old["type"] != new["type"])
    return compared.where(changed).join(files.where("previous_path IS NOT NULL"), ["target_id", "path"]).select(
        "target_id", "path", "previous_path", "name", "copy", old["position"].alias("old_position"), new["position"].alias("new_position"),
        old["type"].alias("old_type"), new["type"].alias("new_type"),
    )
