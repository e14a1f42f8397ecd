"""Choosing how often each document is used, so that sources reach their share of the training words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.rows import numbered, stored

#: Bits that the exact search may keep; they bound how many words of a budget it spends.
EXACT_BITS = 1 << 28


def _closest_sum(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """Bounded knapsack: how many of each size to take so that their sum is as near below ``budget`` as can be.

    ``reached`` has bit s set if a sum of s can be made; counts are split into
    powers of two, so each step is one shift.
    """
    steps, reached, mask = [], 1, (1 << budget + 1) - 1
    for i, (size, count) in enumerate(zip(sizes, counts)):
        count, part = min(count, budget // size), 1
        while count > 0:
            part = min(part, count)
            steps.append((i, part, reached))
            reached |= reached << size * part & mask
            count -= part
            part *= 2
    left, taken = reached.bit_length() - 1, [0] * len(sizes)
    for i, part, before in reversed(steps):
        if not before >> left & 1:
            taken[i] += part
            left -= sizes[i] * part
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words sum up to ``budget`` or just below.

    The last part of the budget, or all of a small one, is spent by an exact
    search. Before it every size gives its share, and larger ones fill up what
    rounding left open.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    exact = min(1 << 17, EXACT_BITS // (4 * len(sizes)))
    taken = (counts * (max(0, budget - exact) / total)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes):
        if left <= exact or not sizes[i]:
            break
        more = min(int(counts[i] - taken[i]), (left - exact) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    open_ = np.flatnonzero((sizes > 0) & (sizes <= left) & (taken < counts))
    taken[open_] += np.array(_closest_sum(sizes[open_].tolist(), (counts - taken)[open_].tolist(), left), np.int64)
    return taken


def _plan(lengths: pd.DataFrame) -> pd.DataFrame:
    """Copies of every document of a source, and how many of each length get one more."""
    lengths = lengths.sort_values("size")  # rows arrive in any order, the choice must not depend on it
    sizes, counts = lengths["size"].to_numpy(), lengths["documents"].to_numpy()
    budget = round(lengths["target"].iloc[0])
    whole = int(budget >= lengths["source_size"].iloc[0] > 0)
    more = fit_budget(sizes, counts, budget - whole * int(lengths["source_size"].iloc[0]))
    return lengths[["nth", "size", "source_size", "target"]].assign(copies=whole, more=more)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words each source should give: ``source``, ``nth`` (its place by name, null last), ``source_size``, ``target``.

    Weights repeat over the sources in order and divide ``share`` times all
    words. No target exceeds ``most`` times its source; the excess goes to the
    others by weight. The table has one row per source.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("nth", F.row_number().over(names))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("nth") - 1) % len(weights) + 1)
    table = table.select("*", weight.alias("weight"), (most * F.col("source_size")).alias("cap"))
    # Sources reach their cap in this order as the amount per unit of weight grows.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "nth")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    table = table.withColumn("level", (share * F.sum("source_size").over(everything) - before) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    reached = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct("cap", "level"))
    first = F.min(F.when(reached.isNotNull(), F.struct((F.col("cap") / F.col("weight")).alias("at"), "nth", "level"))).over(everything)
    return table.select("source", "nth", "source_size", F.least("cap", F.coalesce(first["level"] * F.col("weight"), "cap")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """Say how often to use each document so that every source comes near its target.

    Size is the number of words between blanks; a null text has none. Documents
    are counted by source and exact length, the counts are fitted to the
    target, and among equals a seeded hash chooses. Returns ``doc_id``, ``row``
    (the document's number, the id itself where ids are unique), ``source``,
    ``size``, ``source_size``, ``target`` and ``copies`` (0, 1 or 2 for the
    default ``most``, which may not exceed 2). Documents without a source form
    a source of their own, the last. Repeated rows are documents of their own;
    equal input gives equal output. Other columns are ignored.
    """
    if most > 2:
        raise ValueError("a document is used at most twice")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = stored(numbered(docs, id_col, text_col, source=source_col).select("row", "doc_id", "source", words.alias("size")), "sizes")
    targets = stored(source_targets(rows, weights, share, most), "targets")
    order = F.xxhash64("row", F.lit(seed))
    rows = rows.join(targets.select(F.col("source").alias("name"), "nth"), F.col("source").eqNullSafe(F.col("name"))).select("row", "doc_id", "source", "size", "nth", order.alias("order"), F.shiftrightunsigned(order, 58).alias("part"))
    parts = stored(rows.groupBy("nth", "size", "part").agg(F.count("*").alias("documents")), "lengths")
    plan = parts.groupBy("nth", "size").agg(F.sum("documents").alias("documents")).join(targets.drop("source"), "nth") \
        .groupBy("nth").applyInPandas(_plan, "nth int, size long, source_size long, target double, copies int, more long")
    before = F.sum("documents").over(Window.partitionBy("nth", "size").orderBy("part")) - F.col("documents")
    chosen = parts.select("nth", "size", "part", before.alias("before")).join(plan, ["nth", "size"])
    place = F.row_number().over(Window.partitionBy("nth", "size", "part").orderBy("order", "row"))
    return rows.withColumn("place", place).join(chosen, ["nth", "size", "part"]).select(
        "doc_id", "row", "source", "size", "source_size", "target",
        (F.col("copies") + (F.col("before") + F.col("place") <= F.col("more")).cast("int")).alias("copies"))
