"""Small made-up corpora and plain-Python word rules for the corpus tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {i: i + 32 for i in range(65, 91)}

# The extra columns carry names that the operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, source string, spans int, n_words string, keys int, length string"


def lower(text: str) -> str:
    return text.translate(_LOWER)


def made_up_texts(seed: int = 7) -> list[str | None]:
    """Random texts with copies, near copies, shared passages, periodic, very long, empty and null ones."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéñ漢") for _ in range(r.randint(1, 7))) for _ in range(300)]
    text = lambda n: "".join(r.choice(words) + r.choice([" ", " ", " ", ", ", "\n", "\t "]) for _ in range(n))
    passage = text(60)
    texts: list[str | None] = [text(r.randint(1, 120)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[5], None, None, "", " \n", "one", "one", "Two words", "x" * 3000, "ab " * 400]
    texts += [text(r.randint(0, 20)) + passage + text(r.randint(0, 20)) for _ in range(12)]
    for i in range(20):
        near = texts[i + 10].split(" ")
        near[r.randrange(len(near))] = "edited"
        texts.append(" ".join(near).upper() if i % 5 == 0 else " ".join(near))
    texts.append(text(15_000))
    r.shuffle(texts)
    return texts


def table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with ids that are neither dense nor in order of the rows."""
    rows = [(i * 7 + 1, t, None if i % 9 == 0 else "aa", None if i % 8 == 0 else f"site{i % 5}", 1, "x", 2, None)
            for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
