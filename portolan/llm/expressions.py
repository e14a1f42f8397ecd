"""Column expressions that several native operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, zero: int, merge: Callable[[Column, Column], Column], block: int = 64) -> Column:
    """For each of the integers ``values``, what ``merge`` makes of all before it, beginning with ``zero``.

    Appending to an array copies it, so this is done in blocks, which are then
    brought together: the time grows little faster than the number of values.
    """
    def through(part: Column) -> Column:
        start = F.struct(F.lit(zero).alias("at"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(part, start, lambda done, x: F.struct(merge(done["at"], x).alias("at"), F.concat(done["before"], F.array(done["at"])).alias("before")))

    def joined(parts: Column) -> Column:
        totals = through(F.transform(parts, lambda x: x["at"]))["before"]
        return F.flatten(F.zip_with(parts, totals, lambda part, total: F.transform(part["before"], lambda x: merge(total, x))))

    def cut(all_: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.greatest(F.size(all_) - 1, F.lit(0)) / block).cast("int"))
        return let(F.transform(blocks, lambda i: through(F.slice(all_, i * block + 1, F.lit(block)))), joined)

    return let(values, cut)
