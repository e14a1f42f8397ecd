"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two long columns, ``a`` and ``b``. Each round moves every node
    to its smallest neighbour and drops links that became loops, so paths halve;
    no component is ever gathered in one place.
    """
    links = stored(links.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*").distinct(), "links")
    found = None
    while True:
        moved = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "moved")
        if found is None:
            found = moved.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            found = stored(found.join(moved, found.component == moved.a, "left").select("node", F.coalesce("to", "component").alias("component")), "components")
        ends = moved.select(F.col("a").alias("b"), F.col("to").alias("other"))
        links = stored(links.join(moved, "a").join(ends, "b").select(F.col("to").alias("a"), F.col("other").alias("b")).where("a <> b").distinct(), "links")
        if links.isEmpty():
            return found
