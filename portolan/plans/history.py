"""Records as they were known on any day, before later filings and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions import to_int
from portolan.operators.digests import row_hash
from portolan.plans.arrivals import decoded_arrivals
from portolan.sources.codebooks import Codebooks


def record_history(records: DataFrame) -> DataFrame:
    """Every different version of each record, with the days between which it was the latest.

    A version is known from ``known_from``, its filing day, until ``known_until``, when
    a later one of its id is filed. Without a filing day it is known from the start
    (null); the latest version has no end (null). Versions filed on one day stand together.
    Whole records are moved once, to the others of their id; repeats are told by a hash of the row.
    """
    versions = records.select(*schemas.ARRIVAL_COLUMNS)
    versions = versions.withColumn("__row", row_hash(versions, schemas.ARRIVAL_COLUMNS))
    # Latest first, so the row before the first one of a day has the day that ends it. Repeats are neighbours.
    latest_first = Window.partitionBy("cicid").orderBy(F.desc_nulls_last("dtadfile"), "__row")
    before = F.lag(F.struct(F.col("__row"), F.col("dtadfile").alias("day"))).over(latest_first)
    ends = F.when(~F.col("__before.day").eqNullSafe(F.col("dtadfile")), F.struct(F.col("__before.day").alias("day")))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (versions.withColumn("__before", before).withColumn("known_until", F.last(ends, ignorenulls=True).over(so_far)["day"])
            .filter(~F.col("__before.__row").eqNullSafe(F.col("__row")))
            .select(*schemas.ARRIVAL_COLUMNS, F.col("dtadfile").alias("known_from"), "known_until"))


def as_known_on(history: DataFrame, day: str) -> DataFrame:
    """The records of :func:`record_history` as known at the end of ``day`` (yyyymmdd)."""
    begun = F.col("known_from").isNull() | (F.col("known_from") <= F.lit(day))
    return history.filter(begun & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(day)))).select(*schemas.ARRIVAL_COLUMNS)


def arrivals_as_known(history: DataFrame, books: Codebooks) -> DataFrame:
    """Valid arrivals per month and state as known at the end of every filing month.

    Versions are reduced to how much each filing month changes a group's number; the
    running totals then hold until the group's next change.
    """
    month_of = lambda name: F.substring(name, 1, 6)
    every_month = history.select(F.collect_set(month_of("known_from"))).scalar()
    steps = F.array(F.struct(F.coalesce(month_of("known_from"), F.lit("")).alias("since"), F.lit(1).alias("change")),
                    F.struct(month_of("known_until").alias("since"), F.lit(-1).alias("change")))
    group = ["year", "month", "state_code"]
    changes = (decoded_arrivals(history, books)
               .select(to_int("i94yr").alias("year"), to_int("i94mon").alias("month"), F.col("i94addr").alias("state_code"), F.inline(steps))
               .filter(F.col("since").isNotNull()).groupBy(*group, "since").agg(F.sum("change").alias("change")))
    in_order = Window.partitionBy(*group).orderBy("since")
    levels = changes.select(*group, "since", F.lead("since").over(in_order).alias("until"), F.sum("change").over(in_order).alias("arrivals"))
    held = (F.col("known_month") >= F.col("since")) & (F.col("until").isNull() | (F.col("known_month") < F.col("until")))
    known = levels.filter(F.col("arrivals") > 0).withColumn("known_month", F.explode(every_month)).filter(held)
    return known.select("known_month", *group, "arrivals")
