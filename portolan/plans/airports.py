"""Airports: US airports of the three airport types, with typed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions import first_token, last_token, parse_number

AIRPORT_TYPES = ("small_airport", "medium_airport", "large_airport")
COUNTRY = "US"


def us_airport_rows(airport_listing: DataFrame) -> DataFrame:
    """Listing rows of US small, medium and large airports (exact matches)."""
    return airport_listing.filter((F.col("iso_country") == F.lit(COUNTRY))
                                  & F.col("type").isin(*AIRPORT_TYPES))


def airports_table(airport_listing: DataFrame) -> DataFrame:
    """Region, elevation and position parsed into typed columns.

    The state is the text after the last '-' of the region; longitude is
    the number before the first comma of the coordinates and latitude the
    number after the last one. Unreadable numbers become NULL.
    """
    return us_airport_rows(airport_listing).select(
        "ident", "type", "name",
        parse_number("elevation_ft").alias("elevation_ft"),
        F.col("iso_country").alias("country"),
        last_token("iso_region", "-").alias("state_code"),
        F.col("local_code").alias("city_code"),
        "municipality",
        parse_number(first_token("coordinates", ",")).alias("x_coordinate"),
        parse_number(last_token("coordinates", ",")).alias("y_coordinate"),
    )


def parse_failures(airport_listing: DataFrame) -> DataFrame:
    """Kept US airports whose text fields do not parse cleanly, one row per problem."""
    rows = us_airport_rows(airport_listing)
    coords = F.col("coordinates")
    x_text, y_text = first_token(coords, ","), last_token(coords, ",")
    problems = F.array(
        F.when(F.col("elevation_ft").isNotNull() & parse_number("elevation_ft").isNull(),
               F.struct(F.lit("elevation_not_number").alias("problem"),
                        F.col("elevation_ft").alias("value"))),
        F.when(coords.isNotNull() & ~coords.contains(","),
               F.struct(F.lit("coordinates_no_comma").alias("problem"), coords.alias("value"))),
        F.when(coords.isNotNull() & (parse_number(x_text).isNull() | parse_number(y_text).isNull()),
               F.struct(F.lit("coordinate_not_number").alias("problem"), coords.alias("value"))),
        F.when(F.size(F.split(F.col("iso_region"), "-", -1)) > 2,
               F.struct(F.lit("region_extra_dash").alias("problem"),
                        F.col("iso_region").alias("value"))),
    )
    return (rows.select("ident", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
            .select("ident", "p.problem", "p.value"))


def airports_by_type_per_state(airports: DataFrame) -> DataFrame:
    """Small, medium and large airports per state (a NULL state is one group)."""
    return airports.groupBy("state_code").agg(*[
        F.count_if(F.col("type") == F.lit(t)).alias(f"{t}s") for t in AIRPORT_TYPES
    ])


def elevation_by_state(airports: DataFrame) -> DataFrame:
    """Lowest, highest and mean elevation per state over airports with an elevation."""
    known = airports.filter(F.col("elevation_ft").isNotNull())
    return known.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("airports"),
        F.min("elevation_ft").alias("min_elevation_ft"),
        F.max("elevation_ft").alias("max_elevation_ft"),
        F.avg("elevation_ft").alias("mean_elevation_ft"))


# Reference SQL (DuckDB): the airports table as a named subquery ``airports``.
AIRPORTS_SQL = """
airports AS (
  SELECT ident, type, name,
         TRY_CAST(trim(elevation_ft) AS DOUBLE) AS elevation_ft,
         iso_country AS country,
         list_extract(string_split(iso_region, '-'), -1) AS state_code,
         local_code AS city_code, municipality,
         TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS x_coordinate,
         TRY_CAST(trim(list_extract(string_split(coordinates, ','), -1)) AS DOUBLE) AS y_coordinate
  FROM airport_listing
  WHERE iso_country = 'US' AND type IN ('small_airport', 'medium_airport', 'large_airport')
)"""

AIRPORTS_TABLE_SQL = "SELECT * FROM airports"

AIRPORTS_BY_TYPE_SQL = """
SELECT state_code,
       count(*) FILTER (WHERE type = 'small_airport') AS small_airports,
       count(*) FILTER (WHERE type = 'medium_airport') AS medium_airports,
       count(*) FILTER (WHERE type = 'large_airport') AS large_airports
FROM airports GROUP BY state_code
"""

ELEVATION_BY_STATE_SQL = """
SELECT state_code, count(*) AS airports, min(elevation_ft) AS min_elevation_ft,
       max(elevation_ft) AS max_elevation_ft, avg(elevation_ft) AS mean_elevation_ft
FROM airports WHERE elevation_ft IS NOT NULL GROUP BY state_code
"""

PARSE_FAILURES_SQL = """
WITH kept AS (
  SELECT ident, elevation_ft, coordinates, iso_region FROM airport_listing
  WHERE iso_country = 'US' AND type IN ('small_airport', 'medium_airport', 'large_airport'))
SELECT ident, 'elevation_not_number' AS problem, elevation_ft AS value FROM kept
WHERE elevation_ft IS NOT NULL AND TRY_CAST(trim(elevation_ft) AS DOUBLE) IS NULL
UNION ALL
SELECT ident, 'coordinates_no_comma', coordinates FROM kept
WHERE coordinates IS NOT NULL AND strpos(coordinates, ',') = 0
UNION ALL
SELECT ident, 'coordinate_not_number', coordinates FROM kept
WHERE coordinates IS NOT NULL
  AND (TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) IS NULL
       OR TRY_CAST(trim(list_extract(string_split(coordinates, ','), -1)) AS DOUBLE) IS NULL)
UNION ALL
SELECT ident, 'region_extra_dash', iso_region FROM kept
WHERE length(iso_region) - length(replace(iso_region, '-', '')) > 1
"""
