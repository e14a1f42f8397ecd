"""Small monthly summaries that answer questions about any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.sources.tables import write_parquet

# Sizes of the sketches: distinct numbers are within about 1% (one standard error), ranks within about 0.3%.
DISTINCT_LOG_SIZE, RANK_SIZE = 14, 1000


def monthly_summaries(wide: DataFrame) -> DataFrame:
    """One row per month: arrivals, those with an age, and sketches of admission numbers and ages."""
    return wide.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("age").alias("with_age"),
        F.hll_sketch_agg("admnum", F.lit(DISTINCT_LOG_SIZE)).alias("admissions"), F.kll_sketch_agg_double("age", F.lit(RANK_SIZE)).alias("ages"))


def store_summaries(wide: DataFrame, path: str) -> None:
    """Store the summaries of the months in ``wide``; those of other months stay as they are."""
    write_parquet(monthly_summaries(wide), path, ("year", "month"), replace="partitions")


def travellers_any_period(summaries: DataFrame) -> DataFrame:
    """Arrivals, distinct admissions and typical ages of every span from one month to another."""
    named = summaries.withColumn("number", 100 * F.col("year") + F.col("month"))
    months = named.select(F.collect_set("number")).scalar()
    # Each month takes part in all spans that begin no later and end no earlier.
    spans = (named.withColumn("from_month", F.explode(months)).filter(F.col("from_month") <= F.col("number"))
             .withColumn("to_month", F.explode(months)).filter(F.col("to_month") >= F.col("number")))
    merged = spans.groupBy("from_month", "to_month").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("with_age").alias("with_age"),
        F.hll_sketch_estimate(F.hll_union_agg("admissions")).alias("distinct_admissions"), F.kll_merge_agg_double("ages").alias("ages"))
    age = lambda share: F.when(F.col("with_age") > 0, F.kll_sketch_get_quantile_double("ages", F.lit(share)))
    return merged.select("from_month", "to_month", "arrivals", "with_age", "distinct_admissions", age(0.5).alias("median_age"), age(0.9).alias("p90_age"))
