"""Counts with their share of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_with_share(df: DataFrame, keys: Sequence[str], count_col: str = "arrivals",
                     share_col: str = "share") -> DataFrame:
    """Rows per ``keys`` and their percentage of all rows of ``df``.

    The total is a scalar subquery summing the grouped counts, so the input
    is scanned once and no cross join or single-partition window is needed.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, F.lit(100.0) * F.col(count_col) / total)


def share_within(counts: DataFrame, within: Sequence[str], count_col: str,
                 share_col: str = "share") -> DataFrame:
    """Each row's percentage of the summed ``count_col`` of its ``within`` group.

    For aggregated inputs: each window partition holds one group's rows.
    """
    total = F.sum(count_col).over(Window.partitionBy(*within))
    return counts.withColumn(share_col, F.lit(100.0) * F.col(count_col) / total)
