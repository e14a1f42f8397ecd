"""Ranking within groups and picking one row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1 to ``k``.

    Meant for aggregated inputs (counts per group and member), where each
    group has at most a few thousand rows. Spark plans it as a window with
    a per-partition group limit, so rows past ``k`` are dropped before the
    sort finishes.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= F.lit(k)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1 to ``k``.

    ``orderBy().limit()`` runs as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so no task ever sorts the whole input.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def first_per_group(df: DataFrame, group: Sequence[str], prefer: Sequence[Column],
                    carry: Sequence[str]) -> DataFrame:
    """One row per group: the ``carry`` values of the row smallest under ``prefer``.

    Implemented as ``min(struct(prefer..., carry...))``, an ordinary
    aggregate with map-side partial aggregation: no window, no sort, and a
    hot group is reduced inside each task before the shuffle.
    """
    keys = [f"__k{i}" for i in range(len(prefer))]
    best = F.min(F.struct(*[p.alias(n) for p, n in zip(prefer, keys)],
                          *[F.col(c).alias(c) for c in carry])).alias("__best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col(f"__best.{c}").alias(c)
                                                         for c in carry])


def preview(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows under a total ``order``, for a person to read.

    The order must break every tie, or the rows shown could change between
    runs.
    """
    return df.orderBy(*order).limit(n)
