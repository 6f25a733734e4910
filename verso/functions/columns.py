"""Scalar column expressions: JSON typing, date shape, content hashes, UTF-8 text, paths.

Everything here composes built-in functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a date before its shape is checked: tab, LF, VT, FF, CR, space,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000 and U+FEFF.
# U+0085 is deliberately not in the list.
DATE_SPACE = r"[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
# Four ASCII digits, '-', one or two digits, '-', one or two digits, with that white space around.
DATE_SHAPE = r"\A" + DATE_SPACE + r"*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + DATE_SPACE + r"*\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_success(status: str | Column) -> Column:
    """HTTP status in 200-299; null is not a success."""
    s = col(status)
    return F.coalesce((s >= 200) & (s <= 299), F.lit(False))


def date_shape_ok(value: str | Column) -> Column:
    """True when the text has the accepted year-month-day shape; null gives false."""
    return F.coalesce(col(value).rlike(DATE_SHAPE), F.lit(False))


def variant_type(v: str | Column) -> Column:
    """Upper-case JSON type name of a variant value: OBJECT, ARRAY, STRING, BIGINT, BOOLEAN, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(col(v)), r"^([A-Z]+)", 1)


def variant_text(v: str | Column) -> Column:
    """A JSON value as text: strings unquoted, other scalars as written, JSON null as SQL null."""
    return F.try_variant_get(col(v), "$", "string")


def blob_sha(content: str | Column) -> Column:
    """Lower-case hex SHA-1 of ``'blob ' + <byte length> + NUL + content``; null for null content."""
    c = col(content)
    header = F.encode(F.concat(F.lit("blob "), F.octet_length(c).cast("string"), F.lit("\u0000")), "UTF-8")
    return F.when(c.isNotNull(), F.sha1(F.concat(header, c)))


def utf8_text(content: str | Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col(content).cast("string"))


def strip_prefix(value: str | Column, prefix: str) -> Column:
    """The text after ``prefix``; null unless it starts with it."""
    v = col(value)
    return F.when(v.startswith(prefix), F.substring(v, len(prefix) + 1, 1 << 30))


def replace_first(text: str | Column, token: str, value: str | Column) -> Column:
    """``text`` with its first occurrence of ``token`` replaced; unchanged when absent."""
    t = col(text)
    at = F.instr(t, token)
    return F.when(
        at > 0,
        F.concat(F.substring(t, 1, at - 1), col(value), F.substring(t, at + len(token), 1 << 30)),
    ).otherwise(t)


def parent_dirs(path: str | Column) -> Column:
    """Array of the proper '/'-prefixes of a path, shortest first; empty for a top-level path."""
    parts = F.split(col(path), "/", -1)
    n = F.size(parts)
    return F.when(
        n > 1,
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/")),
    ).otherwise(F.array().cast("array<string>"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one ``timestamp_ntz`` to another, whatever the time zone of the session."""
    return (col(end) - col(start)).cast("interval second").cast("decimal(18,6)")
