"""The monthly fact: arrivals per origin and state beside the state's profile.

The fact pairs each (year, month, origin, state) arrival count with every
demographic profile row and every large airport of the state, so a state
with k large airports repeats its count k times, and airports equal in
name and position merge with their counts added. States without a profile
or a large airport drop out. The fact is therefore not additive;
``arrival_flows`` gives additive counts.

Plan: instead of joining every arrival to every airport and grouping the
blown-up rows, count arrivals first, collapse profiles and airports to
distinct rows with multiplicities, and multiply the three counts after
joining (eager aggregation). The result is identical, but the join inputs
are small aggregates rather than raw arrivals times airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan import schemas
from portolan.operators.quality import source_counts

LARGE_AIRPORT = "large_airport"

# Fact column names of the demographic profile values.
PROFILE_COLUMNS = {
    "median_age": "median_age",
    "percentage_male": "percentage_male",
    "percentage_female": "percentage_female",
    "percentage_veterans": "percentage_veterans",
    "percentage_foreign_born": "percentage_foreign_born",
    "Afroamerican": "percentage_afroamerican",
    "Asian": "percentage_asian",
    "Latino": "percentage_latino",
    "Native": "percentage_native",
    "White": "percentage_white",
}

ARRIVAL_KEYS = ["year", "month", "origin_country", "State", "state_code"]

# Each state's large airports are spread over this many join buckets, and
# the state's (small, aggregated) arrival rows are copied to every bucket,
# so a state with a large share of the airports does not make one task
# produce its whole part of the fact.
AIRPORT_BUCKETS = 16


def arrival_counts(arrivals: DataFrame) -> DataFrame:
    """Arrivals per (year, month, origin_country, State, state_code)."""
    return source_counts(arrivals, ARRIVAL_KEYS).withColumnRenamed("source_count", "__arrivals")


def profile_multiplicity(demographics: DataFrame) -> DataFrame:
    """Distinct profile values per state code, with how many profile rows carry them."""
    return demographics.groupBy(
        "state_code", *[F.col(src).alias(dst) for src, dst in PROFILE_COLUMNS.items()]
    ).agg(F.count(F.lit(1)).alias("__profiles"))


def airport_multiplicity(airports: DataFrame) -> DataFrame:
    """Distinct large airports per state by name and position, with their copies."""
    return (airports.filter(F.col("type") == F.lit(LARGE_AIRPORT))
            .groupBy("state_code", F.col("name").alias("airport_name"),
                     "x_coordinate", "y_coordinate")
            .agg(F.count(F.lit(1)).alias("__airports")))


def arrivals_fact(arrivals: DataFrame, demographics: DataFrame, airports: DataFrame,
                  airport_buckets: int = AIRPORT_BUCKETS) -> DataFrame:
    """The fact table over whatever arrival rows, or counts of them by ``ARRIVAL_KEYS``, are passed in."""
    profiled = arrival_counts(arrivals).join(profile_multiplicity(demographics), "state_code")
    spread = profiled.withColumn("__bucket", F.explode(F.sequence(F.lit(0),
                                                                  F.lit(airport_buckets - 1))))
    ports = airport_multiplicity(airports).withColumn(
        "__bucket", F.pmod(F.xxhash64("airport_name", "x_coordinate", "y_coordinate"),
                           F.lit(airport_buckets)).cast("int"))
    joined = spread.join(ports, ["state_code", "__bucket"])
    number = (F.col("__arrivals") * F.col("__profiles") * F.col("__airports")).cast("bigint")
    return joined.withColumn("number_immigrants", number).select(*schemas.FACT.fieldNames())


# Reference SQL (DuckDB): how many arrivals, profile rows and large airports a
# group has, each counted by itself, and the product of the three.
MONTHLY_FACT_SQL = """
visits AS (SELECT year, month, origin_country, "State", state_code, count(*) AS visitors
           FROM arrivals {only} GROUP BY ALL),
profiles AS (SELECT *, count(*) AS copies FROM demographics GROUP BY ALL),
landings AS (SELECT state_code, name, x_coordinate, y_coordinate, count(*) AS copies
             FROM airports WHERE type = 'large_airport' GROUP BY ALL),
fact AS (
  SELECT v.year, v.month, v.origin_country, v."State", v.state_code,
         CAST(v.visitors * p.copies * l.copies AS BIGINT) AS number_immigrants,
         p.median_age, p.percentage_male, p.percentage_female, p.percentage_veterans, p.percentage_foreign_born,
         p."Afroamerican" AS percentage_afroamerican, p."Asian" AS percentage_asian, p."Latino" AS percentage_latino,
         p."Native" AS percentage_native, p."White" AS percentage_white, l.name AS airport_name, l.x_coordinate, l.y_coordinate
  FROM visits v JOIN profiles p USING (state_code) JOIN landings l USING (state_code)
)"""

FACT_TABLE_SQL = "SELECT * FROM fact"
