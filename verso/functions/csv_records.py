"""Splitting CSV text into records, strictly: a file is either read as written or refused."""

from __future__ import annotations


def _lines(text: str) -> list[list[str]]:
    """Fields of each line of text without quotes. CRLF ends a line like LF; a lone CR is text."""
    return [line.split(",") for line in text.replace("\r\n", "\n").split("\n")]


def split_records(text: str) -> list[list[str]] | None:
    """The records of a CSV text as lists of fields, or None if it is malformed.

    A field that starts with a quote runs to its closing quote and may hold commas and line ends; two
    quotes inside it stand for one. Any other quote, one that is never closed, and text after a closing
    quote make the text malformed. Nothing is trimmed, and empty lines are no records.
    """
    plain, *quoted = text.split('"')
    if len(quoted) % 2:
        return None
    lines = _lines(plain)
    filled = set()  # lines that are records even if they hold one empty field
    last = len(quoted) - 2
    open_field = False
    for i in range(0, len(quoted), 2):
        inside, after = quoted[i], quoted[i + 1]
        if open_field:
            lines[-1][-1] += '"' + inside
        elif lines[-1][-1]:
            return None
        else:
            lines[-1][-1] = inside
            filled.add(len(lines) - 1)
        open_field = not after and i < last
        if after:
            if not after.startswith((",", "\n", "\r\n")):
                return None
            (_, *fields), *more = _lines(after)
            lines[-1] += fields
            lines += more
    return [line for i, line in enumerate(lines) if line != [""] or i in filled]
