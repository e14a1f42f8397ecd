"""One table for dashboards: arrivals by month, origin and state, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan import schemas

# Columns that are totalled together; year and month are one dimension.
DIMENSIONS = (("year", "month"), ("origin_country",), ("state_code",))
COUNTS = {
    "male": "gender = 'M'",
    "female": "gender = 'F'",
    "business": "visa_category = 1",
    "pleasure": "visa_category = 2",
    "student": "visa_category = 3",
}


def dashboard_cube(arrivals: DataFrame) -> DataFrame:
    """A row for each combination of values that occurs in each subset of the dimensions.

    A dimension outside the subset is NULL, meaning all. ``arrivals`` has the
    wide layout. Every row tells how many arrivals it covers, how many of each
    gender and visa category, their average age and the busiest port (of
    equally busy ones the smallest code). Arrivals are counted once at the
    finest level, and all subtotals are made from those counts.
    """
    keys = [c for columns in DIMENSIONS for c in columns]
    finest = arrivals.groupBy(*keys, "city_code").agg(
        F.count(F.lit(1)).alias("arrivals"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in COUNTS.items()),
        F.sum("age").alias("ages"), F.count("age").alias("aged"))
    subsets = [[]]
    for columns in DIMENSIONS:
        subsets += [[*subset, *columns] for subset in subsets]
    sums = ["arrivals", *COUNTS, "ages", "aged"]
    by_port = finest.groupingSets([[*subset, "city_code"] for subset in subsets], *keys, "city_code") \
        .agg(*(F.sum(c).alias(c) for c in sums))
    busiest = F.min(F.struct(-F.col("arrivals"), F.col("city_code").alias("code")))["code"]
    return by_port.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("arrivals", *COUNTS)), F.try_divide(F.sum("ages"), F.sum("aged")).alias("average_age"),
        busiest.alias("top_city_code")).select(*schemas.DASHBOARD.fieldNames())


# Reference SQL (DuckDB) over a named subquery ``arrivals``.
DASHBOARD_CUBE_SQL = """
SELECT t.*, (SELECT p.city_code FROM ports_busy p
             WHERE p.year IS NOT DISTINCT FROM t.year AND p.month IS NOT DISTINCT FROM t.month
               AND p.origin_country IS NOT DISTINCT FROM t.origin_country
               AND p.state_code IS NOT DISTINCT FROM t.state_code) AS top_city_code
FROM (SELECT year, month, origin_country, state_code, count(*) AS arrivals,
             count(*) FILTER (WHERE gender = 'M') AS male, count(*) FILTER (WHERE gender = 'F') AS female,
             count(*) FILTER (WHERE visa_category = 1) AS business,
             count(*) FILTER (WHERE visa_category = 2) AS pleasure,
             count(*) FILTER (WHERE visa_category = 3) AS student, avg(age) AS average_age
      FROM arrivals GROUP BY CUBE ((year, month), origin_country, state_code)) t
"""

BUSY_PORTS_SQL = """
ports_busy AS (
  SELECT year, month, origin_country, state_code, city_code
  FROM (SELECT year, month, origin_country, state_code, city_code, count(*) AS n,
               grouping(year, origin_country, state_code) AS level
        FROM arrivals GROUP BY city_code, CUBE ((year, month), origin_country, state_code))
  QUALIFY row_number() OVER (PARTITION BY level, year, month, origin_country, state_code
                             ORDER BY n DESC, city_code) = 1
)"""
