"""Small made-up documents with odd rows, for the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "sa", "té", "vo") for b in ("ra", "st", "ng", "l", "dem", "x")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


#: Repeats, near copies, shared passages, nulls, blanks, one very long word and repeated ids.
TEXTS = [
    prose(1, 80), prose(1, 80), prose(1, 80) + " end", prose(2, 30) + " " + prose(1, 40), prose(3, 25) * 3, None, "", " \t\n ",
    "a " * 200, "z" * 5000, prose(4, 120), prose(5, 10) + "\n" + prose(4, 60) + "\r\n" + prose(5, 10), "Word", "word", "é ü " * 30, prose(4, 3000),
]


def documents(spark: SparkSession, texts: list[str | None] = TEXTS, ids: list[int | None] | None = None) -> DataFrame:
    """Documents with columns whose names the operators use themselves."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, x, "s", 7, "old", None) for i, x in zip(ids, texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row int, overlap string, secrets int").repartition(3)
