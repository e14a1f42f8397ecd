"""Names that may be spelt differently, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of one piece that are compared with others in one place.
TOGETHER = 2_000
#: Pairs that a task compares, on average.
PAIRS_PER_TASK = 20_000_000


def tidy_name(name: Column) -> Column:
    """Lower case, trimmed, with single spaces; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(name, r"\s+", " "))), F.lit(""))


def _pieces(name: Column) -> Column:
    """The different runs of three characters, with two spaces before the name and one after, each as one number."""
    padded = F.concat(F.lit("  "), name, F.lit(" "))
    code = lambda at: F.ascii(F.substring(padded, at, F.lit(1))).cast("long")
    number = lambda i: F.shiftleft(code(i), 42) + F.shiftleft(code(i + 1), 21) + code(i + 2)
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), number))


def _early(size: Column, share: float) -> Column:
    """How many first pieces of a name hold one of any ``share`` of its pieces."""
    return size - F.ceil(F.lit(share) * size - F.lit(1e-9)).cast("int") + 1


def similar_names(names: DataFrame, least: float = 0.5) -> DataFrame:
    """All pairs of different values of ``name`` that share at least ``least`` of their pieces.

    ``names`` has each name once. Pieces are put in one order, rarest first. Names so
    similar must share a piece among the first few, so only names that do are compared.
    Of the name with fewer pieces fewer are needed. The names of a frequent piece are
    compared in several places, and tasks are as many as the pairs to compare call for.
    """
    pieces = names.select("name", F.explode(_pieces(F.col("name"))).alias("piece"))
    ranked = pieces.join(pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("names")), "piece").groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("ranked")).withColumn("size", F.size("ranked"))
    filed = ranked.select("name", "size", F.col("ranked.piece").alias("pieces"), F.posexplode(F.slice("ranked", F.lit(1), _early(F.col("size"), least))).alias("at", "early"))
    filed = filed.select("name", "size", "pieces", "at", "early.piece", F.ceil(F.col("early.names") / TOGETHER).cast("int").alias("places"))
    if_smaller = F.col("at") < _early(F.col("size"), 2 * least / (1 + least))
    pairs = filed.groupBy("piece").agg((F.count(F.lit(1)) * F.count_if(if_smaller)).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0

    side = lambda rows, s: rows.select("piece", "place", *[F.col(c).alias(f"{c}_{s}") for c in ("name", "size", "pieces", "at")])
    larger = side(filed.withColumn("place", F.pmod(F.hash("name"), "places")), "x")
    smaller = side(filed.filter(if_smaller).withColumn("place", F.explode(F.sequence(F.lit(0), F.col("places") - 1))), "y")
    met = larger.repartition(2 + pairs // PAIRS_PER_TASK, "piece", "place").join(smaller, ["piece", "place"])

    in_order = F.struct("size_y", "name_y") < F.struct("size_x", "name_x")
    # A pair counts where it meets under the first piece that it shares; only those after it can be shared too.
    can_share = F.least(F.col("size_x") - F.col("at_x"), F.col("size_y") - F.col("at_y"))
    enough = can_share >= least / (1 + least) * (F.col("size_x") + F.col("size_y")) - 1e-9
    both = F.array_intersect("pieces_x", "pieces_y")
    similarity = F.size(both) / (F.col("size_x") + F.col("size_y") - F.size(both))
    return met.filter(enough & in_order & (similarity >= least) & (both[0] == F.col("piece"))).select(
        F.least("name_x", "name_y").alias("name_a"), F.greatest("name_x", "name_y").alias("name_b"), similarity.alias("similarity"))


def similar_names_of_sources(sources: dict[str, DataFrame], least: float = 0.5) -> DataFrame:
    """Similar pairs among the names of several one-column tables, with the sources that hold each name."""
    parts = [frame.select(tidy_name(F.col(frame.columns[0])).alias("name"), F.lit(source).alias("source")) for source, frame in sources.items()]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    held = every.filter(F.col("name").isNotNull()).groupBy("name").agg(F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources"))
    pairs = similar_names(held.select("name"), least)
    for side in "ab":
        pairs = pairs.join(held.select(F.col("name").alias(f"name_{side}"), F.col("sources").alias(f"sources_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "similarity", "sources_a", "sources_b")
