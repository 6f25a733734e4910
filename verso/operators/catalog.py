"""Catalog operators: parse landed responses, pick the CSV resource, validate its date.

A catalog response is one JSON document. It is parsed once into a VARIANT and its resources
array is walked with array higher-order functions inside the row, so resolution needs no
explode and no shuffle. Repeated responses are removed after resolution, on the small result
rows, instead of shuffling whole bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_shape_ok, is_success, variant_text, variant_type

RESPONSE_KEY = ["source_url", "fetched_at"]

# Resolution outcomes of one response.
OK = "OK"
SOURCE_ERROR = "SOURCE_ERROR"
INVALID_DATE = "INVALID_DATE"
NO_CSV = "NO_CSV"
MULTIPLE_CSV = "MULTIPLE_CSV"


# A date given as a JSON number. Inside a JSON string its quotes would be escaped, so this finds fields only.
# The pattern begins with plain text, which regular expressions find many times faster than anything else.
NUMERIC_DATE = (
    r'"data_last_updated"(?<!\\"data_last_updated")\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?=\s*[,}])'
)
DATE_AS_WRITTEN = "data_last_updated#text"


def parse_documents(responses: DataFrame) -> DataFrame:
    """Add ``usable`` and ``resources`` (array<variant>, null when unusable) to each response.

    Of a key that an object repeats, the last value counts. JSON parsers read ``1.50`` as 1.5, so a
    number's own text is added beside it as a field ``DATE_AS_WRITTEN``.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.try_parse_json(F.regexp_replace("body", NUMERIC_DATE, f'$0,"{DATE_AS_WRITTEN}":"$1"'))
    res = F.try_variant_get(doc, "$.result.resources", "variant")
    usable = is_success("http_status") & (variant_type(res) == "ARRAY")
    return responses.withColumn("resources", F.when(usable, F.try_variant_get(res, "$", "array<variant>"))).withColumn(
        "usable", F.col("resources").isNotNull()
    )


def _field(e: Column, name: str) -> Column:
    return F.try_variant_get(e, f"$.{name}", "variant")


def _string_field(e: Column, name: str) -> Column:
    """The field's value when it is a JSON string, else null."""
    v = _field(e, name)
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _describe(e: Column, i: Column, suffix: str) -> Column:
    """One resource as a struct with its typed fields and its problem code, if any.

    problem: 'S' for a source error (not an object, url not a string, or a CSV date that is
    truthy but not a string), 'D' for a CSV whose date is falsy or badly shaped, null otherwise.
    """
    url = _string_field(e, "url")
    d = _field(e, "data_last_updated")
    dtype = variant_type(d)
    is_number = dtype.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
    dtext = F.coalesce(F.when(is_number, _string_field(e, DATE_AS_WRITTEN)), variant_text(d))
    is_obj = variant_type(e) == "OBJECT"
    is_csv = F.coalesce(url.endswith(suffix), F.lit(False))
    falsy = (
        d.isNull()
        | (dtype == "VOID")
        | ((dtype == "BOOLEAN") & (dtext == "false"))
        | (is_number & (F.try_variant_get(d, "$", "double") == 0))
    )
    date_problem = (
        F.when(dtype == "STRING", F.when(~date_shape_ok(dtext), F.lit("D")))
        .when(falsy, F.lit("D"))
        .otherwise(F.lit("S"))
    )
    problem = F.when(~is_obj | url.isNull(), F.lit("S")).when(is_csv, date_problem)
    return F.struct(
        i.alias("pos"),
        url.alias("url"),
        _string_field(e, "format").alias("format"),
        dtext.alias("data_last_updated"),
        (dtype == "STRING").alias("date_is_string"),
        is_csv.alias("is_csv"),
        problem.alias("problem"),
    )


def described(responses: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Parsed responses with ``items``: the resources as described structs, in array order."""
    return parse_documents(responses).withColumn(
        "items", F.transform(F.col("resources"), lambda e, i: _describe(e, i, suffix))
    )


def scan_catalog(responses: DataFrame) -> DataFrame:
    """One row per resource of a usable response (pos from 0), or one error row per unusable one."""
    d = described(responses)
    err = F.array(
        F.struct(
            F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast("string").alias("url"),
            F.lit(None).cast("string").alias("format"),
            F.lit(None).cast("string").alias("data_last_updated"),
        )
    )
    rows = F.when(
        F.col("usable"),
        F.transform("items", lambda x: F.struct(x.pos, x.url, x.format, x.data_last_updated)),
    ).otherwise(err)
    return (
        d.select(*RESPONSE_KEY, (~F.col("usable")).alias("is_error"), F.explode(rows).alias("r"))
        .select(*RESPONSE_KEY, "r.pos", "r.url", "r.format", "r.data_last_updated", "is_error")
        .dropDuplicates(RESPONSE_KEY + ["pos"])
    )


def resource_rows(responses: DataFrame) -> DataFrame:
    """Resources of usable responses only, with the typed flags used by the checks."""
    d = described(responses).where("usable")
    return (
        d.select(*RESPONSE_KEY, F.explode("items").alias("r"))
        .select(*RESPONSE_KEY, "r.*")
        .dropDuplicates(RESPONSE_KEY + ["pos"])
    )


def select_resources(responses: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Resources whose url ends with ``suffix`` exactly, numbered per response in array order."""
    d = described(responses, suffix).where("usable")
    kept = F.filter("items", lambda x: x.is_csv)
    return (
        d.select(*RESPONSE_KEY, F.posexplode(kept).alias("rank0", "r"))
        .select(
            *RESPONSE_KEY,
            F.col("r.pos").alias("pos"),
            (F.col("rank0") + 1).cast("int").alias("csv_rank"),
            F.col("r.url").alias("url"),
            F.col("r.data_last_updated").alias("data_last_updated"),
        )
        .dropDuplicates(RESPONSE_KEY + ["pos"])
    )


def validate_dates(responses: DataFrame) -> DataFrame:
    """Every resource's data_last_updated with whether it is a JSON string of the accepted shape."""
    return resource_rows(responses).select(
        *RESPONSE_KEY,
        "pos",
        F.col("data_last_updated").alias("value"),
        (F.col("date_is_string") & date_shape_ok("data_last_updated")).alias("is_valid"),
    )


def rejections(responses: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Why each rejected response was rejected, one row per resource to blame.

    A bad date or a source error blames the resource that ended the walk; several CSVs blame each
    of them. A response that is unusable as a whole, or has no CSV, gives one row without a resource.
    """
    d = described(responses, suffix)
    first = F.filter("items", lambda x: x.problem.isNotNull())
    csvs = F.filter("items", lambda x: x.is_csv)
    blamed = F.when(F.size(first) > 0, F.slice(first, 1, 1)).when(F.size(csvs) > 1, csvs)
    status = resolved_columns(responses, suffix).select(*RESPONSE_KEY, "status").dropDuplicates(RESPONSE_KEY)
    rows = d.dropDuplicates(RESPONSE_KEY).select(*RESPONSE_KEY, F.explode_outer(blamed).alias("r"))
    return rows.join(status.where(F.col("status") != OK), RESPONSE_KEY).select(
        *RESPONSE_KEY, "status", F.col("r.pos").cast("int").alias("pos"), F.col("r.url").alias("url"),
        F.col("r.data_last_updated").alias("date_text"),
    )


def resolved_columns(responses: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Row-local resolution of each response: status, download_url, published_date, csv_count."""
    d = described(responses, suffix)
    problems = F.transform("items", lambda x: x.problem.isNotNull())
    first = F.array_position(problems, True)  # 1-based; 0 when there is no problem
    walked = F.when(first > 0, F.slice("items", 1, F.greatest(first - 1, F.lit(0)))).otherwise(F.col("items"))
    csvs = F.filter(walked, lambda x: x.is_csv)
    n = F.size(csvs)
    first_problem = F.when(first > 0, F.element_at("items", first.cast("int")).getField("problem"))
    status = (
        F.when(~F.col("usable"), F.lit(SOURCE_ERROR))
        .when(first_problem == "S", F.lit(SOURCE_ERROR))
        .when(first_problem == "D", F.lit(INVALID_DATE))
        .when(n == 0, F.lit(NO_CSV))
        .when(n == 1, F.lit(OK))
        .otherwise(F.lit(MULTIPLE_CSV))
    )
    only = F.try_element_at(csvs, F.lit(1))
    return d.select(
        *RESPONSE_KEY,
        "http_status",
        status.alias("status"),
        F.when(status == OK, only.getField("url")).alias("download_url"),
        F.when(status == OK, only.getField("data_last_updated")).alias("published_date"),
        F.when(status != SOURCE_ERROR, n).cast("int").alias("csv_count"),
    )


def resolve_sources(responses: DataFrame, suffix: str = ".csv") -> DataFrame:
    """One row per distinct response: its status and, for OK, the CSV url and untrimmed date."""
    return (
        resolved_columns(responses, suffix)
        .dropDuplicates(RESPONSE_KEY)
        .select(*RESPONSE_KEY, "status", "download_url", "published_date", "csv_count")
    )


def resolved_with_status(responses: DataFrame) -> DataFrame:
    """resolve_sources plus the response's http_status, one row per distinct response."""
    return resolved_columns(responses).dropDuplicates(RESPONSE_KEY)


def versioned_paths(resolved: DataFrame, targets: DataFrame) -> DataFrame:
    """Name the path of every OK version for every target of its catalog."""
    ok = resolved.where(F.col("status") == OK).select(*RESPONSE_KEY, "download_url", "published_date")
    t = targets.select("target_id", "source_url", "repo", "branch", "data_dir", "file_prefix")
    file_name = F.concat(F.col("file_prefix"), F.translate("published_date", "-", "_"), F.lit(".csv"))
    return (
        ok.join(t, "source_url")
        .withColumn("file_name", file_name)
        .select(
            "target_id",
            "source_url",
            "fetched_at",
            "repo",
            "branch",
            "download_url",
            "published_date",
            "file_name",
            F.concat(F.col("data_dir"), F.lit("/"), F.col("file_name")).alias("path"),
        )
    )
