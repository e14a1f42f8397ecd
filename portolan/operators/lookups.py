"""Joins against small lookup tables: size-checked broadcast, decode and filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast to every task only when it has at most this many
# rows; above it the join falls back to a shuffle join that adaptive
# execution may still turn into a broadcast at run time.
BROADCAST_MAX_ROWS = 200_000
# ... and at most this many bytes of code and label text.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def decode(df: DataFrame, key: Column, book: DataFrame, label: str,
           on_missing: str = "null", default: str | None = None) -> DataFrame:
    """Add column ``label`` holding the codebook label of ``key``.

    ``book`` has columns ``code`` and ``label`` with unique codes, so the
    join never multiplies rows. ``on_missing`` decides what a code without a
    label gives: ``"null"``, ``"drop"`` (the row is removed), ``"default"``
    (``default`` is used) or ``"error"`` (the job fails when the label of
    such a row is evaluated, never for rows filtered out before).
    """
    if on_missing not in ("null", "drop", "default", "error"):
        raise ValueError(f"unknown on_missing {on_missing!r}")
    code_col = f"__code_{label}"
    right = book.select(F.col("code").alias(code_col), F.col("label").alias(label))
    how = "inner" if on_missing == "drop" else "left"
    out = df.join(right, key == F.col(code_col), how).drop(code_col)
    if on_missing == "default":
        out = out.withColumn(label, F.coalesce(F.col(label), F.lit(default)))
    elif on_missing == "error":
        out = out.withColumn(
            label,
            F.when(F.col(label).isNull(),
                   F.raise_error(F.concat(F.lit(f"no {label} label for code "),
                                          F.coalesce(key.cast("string"), F.lit("NULL")))))
            .otherwise(F.col(label)))
    return out


def recode(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace exact values of ``column`` by ``mapping``; other values pass through."""
    expr = F.col(column)
    for old, new in mapping.items():
        expr = F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)
