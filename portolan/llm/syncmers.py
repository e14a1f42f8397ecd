"""Document fingerprints from closed syncmers, in built-in column functions only.

Every run of ten characters is looked at by itself: it is an anchor if the least
hash of its five strings of six characters is that of the first or the last. So
an edit moves no anchor but those whose characters it touches, and two texts can
be matched by anchors and their places, also if they are short or written
without blanks. The fingerprint keeps the smallest anchor hashes in the order of
their places, and only anchors that come in the same order in both texts match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.expressions import let
from portolan.llm.rows import numbered

#: Characters of a run, and of the strings in it whose hashes are compared.
RUN, PART = 10, 6
#: Anchor hashes in a fingerprint.
KEPT = 64


def _anchors(text: Column, make: Callable[[Column, Column], Column]) -> Column:
    """What ``make`` gives for the place and hash of each anchor."""
    plain = F.trim(F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "))
    hashes = F.transform(F.regexp_extract_all(plain, F.lit(f"(?s)(?=(.{{{PART}}}))"), F.lit(1)), lambda part: F.xxhash64(part))
    parts = RUN - PART + 1

    def chosen(h: Column) -> Column:
        def look(x: Column, i: Column) -> Column:
            *inner, last = (F.get(h, i + j) for j in range(1, parts))
            return F.when(F.least(x, last) <= F.least(*inner), make(i, F.xxhash64(x, last)))

        return F.array_compact(F.transform(F.slice(h, 1, F.greatest(F.size(h) - parts + 1, F.lit(0))), look))

    whole = F.when(plain != "", F.array(make(F.lit(0), F.xxhash64(plain)))).otherwise(F.array())
    return let(let(hashes, chosen), lambda found: F.when(F.size(found) == 0, whole).otherwise(found))


def anchors(text: Column) -> Column:
    """Anchors of a text as an array of (``place``, ``hash``); ``place`` counts characters from 0.

    Any stretch of blanks counts as one, and none at either end. A text in which
    no run is chosen has one anchor, all of it; an empty one has none.
    """
    return _anchors(text, lambda place, value: F.struct(place.alias("place"), value.alias("hash")))


def sketch(text: Column) -> Column:
    """The smallest different anchor hashes of a text, cut to 31 bits, in the order of their first places."""
    cut = _anchors(text, lambda place, value: F.shiftrightunsigned(value, 33).cast("int"))

    def smallest(x: Column) -> Column:
        return let(F.get(F.sort_array(x), F.lit(KEPT - 1)), lambda most: F.when(most.isNull(), x).otherwise(F.filter(x, lambda v: v <= most)))

    return let(F.array_distinct(cut), smallest)


def fingerprint(sketch_: Column) -> Column:
    """A sketch as text, eight hexadecimal digits per anchor."""
    return F.array_join(F.transform(sketch_, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def _in_order(a: Column, b: Column) -> Column:
    """Size of the longest choice of values that ``a`` and ``b``, which hold the same ones, have in the same order."""
    def longer(ends: Column, place: Column) -> Column:
        # The lowest place at which a rising choice of each size can end.
        return let(F.filter(ends, lambda e: e < place), lambda below: F.concat(below, F.array(place), F.slice(ends, F.size(below) + 2, KEPT)))

    places = F.transform(a, lambda x: F.array_position(b, x).cast("int"))
    return F.when(a == b, F.size(a)).otherwise(F.aggregate(places, F.array().cast("array<int>"), longer, F.size))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that two texts have in common and in the same order, from 0 to 1; two empty texts are alike."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)

    def share(u: Column) -> Column:
        common = F.struct(F.array_intersect(F.array_intersect(a, b), u).alias("a"), F.array_intersect(F.array_intersect(b, a), u).alias("b"))
        return F.when(F.size(u) == 0, F.lit(1.0)).otherwise(let(common, lambda x: _in_order(x["a"], x["b"])) / F.size(u))

    return let(least, share)


#: Neighbouring document numbers that are put in order together.
_SPAN = 4096


def following(rows: DataFrame) -> DataFrame:
    """For each ``row`` the next lower one, ``after``; the highest follows the lowest."""
    span = F.floor(F.col("row") / _SPAN)
    inside = rows.select("row", span.alias("span"), F.lead("row").over(Window.partitionBy(span).orderBy(F.desc("row"))).alias("after"))
    tops = rows.groupBy(span.alias("span")).agg(F.max("row").alias("top"))
    order = Window.orderBy(F.desc("span"))
    next_top = tops.select("span", F.coalesce(F.lead("top").over(order), F.first("top").over(order)).alias("next_top"))
    return inside.join(next_top, "span").select("row", F.coalesce("after", "next_top").alias("after"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, its neighbour's, and an edited version that ends like the neighbour begins.

    The neighbour is the document with the next smaller id; the largest follows
    the smallest. The edit replaces the last third of the characters by as many
    from the neighbour's start, or all it has. Returns ``doc_id``, ``n_chars``,
    ``next_id`` (the neighbour's), ``edited`` (the text) and the sketches
    ``own``, ``of_edited`` and ``of_next``. A null text is empty. Null ids come last; rows that share an
    id are ordered by text. Other columns are ignored.
    """
    rows = numbered(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.select("row", "doc_id", "text", sketch(F.col("text")).alias("own"))
    thirds = rows.select("row", F.floor(F.length("text") / 3).cast("int").alias("third"))
    wanted = following(rows.select("row")).join(thirds, "row").select(F.col("after").alias("row"), F.col("row").alias("wanted_by"), "third")
    # Both joins take the same columns of the documents, so these are shuffled once.
    starts = rows.join(wanted, "row").select(F.col("wanted_by").alias("row"), F.left("text", F.col("third")).alias("start"), F.col("own").alias("of_next"), F.col("doc_id").alias("next_id"))
    kept = F.left("text", F.length("text") - F.floor(F.length("text") / 3).cast("int"))
    return rows.join(starts, "row").select("doc_id", F.length("text").cast("long").alias("n_chars"), "next_id", F.concat(kept, "start").alias("edited"), "own", "of_next") \
        .select("*", sketch(F.col("edited")).alias("of_edited"))
