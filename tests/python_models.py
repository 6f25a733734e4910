"""Plain-Python models of the catalog rules, used as brute-force checks of the Spark plans."""

from __future__ import annotations

import json
import re

SPACE = "\t\n\x0b\f\r   " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　﻿"
SHAPE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def date_ok(value) -> bool:
    if not isinstance(value, str):
        return False
    return SHAPE.fullmatch(value.strip(SPACE)) is not None


def resources(status, body):
    if status is None or not 200 <= status <= 299 or body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    result = doc.get("result") if isinstance(doc, dict) else None
    res = result.get("resources") if isinstance(result, dict) else None
    return res if isinstance(res, list) else None


def resolve(status, body, suffix=".csv"):
    """(status, download_url, published_date, csv_count) by walking resources in order."""
    res = resources(status, body)
    if res is None:
        return ("SOURCE_ERROR", None, None, None)
    found = []
    for e in res:
        if not isinstance(e, dict) or not isinstance(e.get("url"), str):
            return ("SOURCE_ERROR", None, None, None)
        url = e["url"]
        if url.endswith(suffix):
            d = e.get("data_last_updated")
            if isinstance(d, str):
                if not date_ok(d):
                    return ("INVALID_DATE", None, None, len(found))
            elif d is None or d is False or (isinstance(d, (int, float)) and not isinstance(d, bool) and d == 0):
                return ("INVALID_DATE", None, None, len(found))
            else:
                return ("SOURCE_ERROR", None, None, None)
            found.append((url, d))
    if not found:
        return ("NO_CSV", None, None, 0)
    if len(found) == 1:
        return ("OK", found[0][0], found[0][1], 1)
    return ("MULTIPLE_CSV", None, None, len(found))
