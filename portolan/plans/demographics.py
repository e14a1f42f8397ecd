"""Demographics: city-by-race rows rolled up to state profiles.

Each input row is one city and race, with the city's totals repeated on
every race row. The roll-up works per (state, state code, race) group:
mean of city median ages and sums of the population columns. For listed
states the five population totals and the age are then replaced by their
maximum over the state's groups, since summing across races would count a
city once per race. Shares are percentages of the total population, and
the race shares become one column per race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions import percent_of
from portolan.operators.lookups import recode
from portolan.operators.reshape import fill_group_max, pivot_mean
from portolan.sources.codebooks import STATES, Codebooks

# Race labels shortened to the names of the race share columns.
RACE_RENAMES = {
    "American Indian and Alaska Native": "Native",
    "Black or African-American": "Afroamerican",
    "Hispanic or Latino": "Latino",
}

POPULATION_COLUMNS = ["total_population", "male_population", "female_population",
                      "veterans", "foreign_born"]

PROFILE_INDEX = ["State", "state_code", "median_age", "percentage_male", "percentage_female",
                 "percentage_veterans", "percentage_foreign_born"]


def race_groups(city_demographics: DataFrame, shorten_races: bool = True) -> DataFrame:
    """Per (State, state_code, race): mean median age and population sums.

    Rows with a missing state, code or race are dropped first; race labels
    are shortened first unless ``shorten_races`` is false. A sum over no
    values is 0; repeated rows count each time.
    """
    clean = (city_demographics
             .filter(F.col("state").isNotNull() & F.col("state_code").isNotNull()
                     & F.col("race").isNotNull())
             .withColumnRenamed("state", "State"))
    if shorten_races:
        clean = recode(clean, "race", RACE_RENAMES)
    return clean.groupBy("State", "state_code", "race").agg(
        F.avg("median_age").alias("median_age"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in POPULATION_COLUMNS + ["race_count"]],
    )


def demographics_table(city_demographics: DataFrame, books: Codebooks) -> DataFrame:
    """State profiles with population shares and one share column per race."""
    groups = race_groups(city_demographics)
    listed = books.section(STATES).select(F.col("code").alias("__listed"))
    flagged = groups.join(listed, F.col("state_code") == F.col("__listed"), "left")
    filled = fill_group_max(flagged, "state_code", POPULATION_COLUMNS + ["median_age"],
                            only_when=F.col("__listed").isNotNull())
    shares = filled.select(
        "State", "state_code", "race", "median_age",
        percent_of("male_population", "total_population").alias("percentage_male"),
        percent_of("female_population", "total_population").alias("percentage_female"),
        percent_of("veterans", "total_population").alias("percentage_veterans"),
        percent_of("foreign_born", "total_population").alias("percentage_foreign_born"),
        percent_of("race_count", "total_population").alias("race_share"),
    )
    complete = shares.dropna(subset=PROFILE_INDEX)
    wide = pivot_mean(complete, PROFILE_INDEX, "race", "race_share", schemas.RACE_COLUMNS)
    return wide.select(*schemas.DEMOGRAPHICS.fieldNames())


def state_population(city_demographics: DataFrame) -> DataFrame:
    """Population per state code: the largest (State, race) group total of the code."""
    return (race_groups(city_demographics, shorten_races=False).groupBy("state_code")
            .agg(F.max("total_population").alias("population")))


# Reference SQL (DuckDB): the demographics table as a named subquery
# ``demographics``, written as the roll-up is described: group sums and
# means, state maxima for listed states, shares, then one column per race.
DEMOGRAPHICS_SQL = """
demo_rows AS (
  SELECT state AS "State", state_code,
         CASE race WHEN 'American Indian and Alaska Native' THEN 'Native'
                   WHEN 'Black or African-American' THEN 'Afroamerican'
                   WHEN 'Hispanic or Latino' THEN 'Latino' ELSE race END AS race,
         median_age, total_population, male_population, female_population, veterans,
         foreign_born, race_count
  FROM city_demographics
  WHERE state IS NOT NULL AND state_code IS NOT NULL AND race IS NOT NULL
),
demo_groups AS (
  SELECT "State", state_code, race, avg(median_age) AS median_age,
         coalesce(sum(total_population), 0) AS total, coalesce(sum(male_population), 0) AS male,
         coalesce(sum(female_population), 0) AS female, coalesce(sum(veterans), 0) AS veterans,
         coalesce(sum(foreign_born), 0) AS foreign_born, coalesce(sum(race_count), 0) AS race_count
  FROM demo_rows GROUP BY "State", state_code, race
),
demo_max AS (
  SELECT state_code, max(median_age) AS median_age, max(total) AS total, max(male) AS male,
         max(female) AS female, max(veterans) AS veterans, max(foreign_born) AS foreign_born
  FROM demo_groups GROUP BY state_code
),
demo_filled AS (
  SELECT g."State", g.state_code, g.race, g.race_count,
         CASE WHEN s.code IS NULL THEN g.median_age ELSE m.median_age END AS median_age,
         CASE WHEN s.code IS NULL THEN g.total ELSE m.total END AS total,
         CASE WHEN s.code IS NULL THEN g.male ELSE m.male END AS male,
         CASE WHEN s.code IS NULL THEN g.female ELSE m.female END AS female,
         CASE WHEN s.code IS NULL THEN g.veterans ELSE m.veterans END AS veterans,
         CASE WHEN s.code IS NULL THEN g.foreign_born ELSE m.foreign_born END AS foreign_born
  FROM demo_groups g
  LEFT JOIN states s ON g.state_code = s.code
  LEFT JOIN demo_max m ON g.state_code = m.state_code
),
demo_shares AS (
  SELECT "State", state_code, race, median_age,
         CAST(male AS DOUBLE) / NULLIF(total, 0) * 100.0 AS percentage_male,
         CAST(female AS DOUBLE) / NULLIF(total, 0) * 100.0 AS percentage_female,
         CAST(veterans AS DOUBLE) / NULLIF(total, 0) * 100.0 AS percentage_veterans,
         CAST(foreign_born AS DOUBLE) / NULLIF(total, 0) * 100.0 AS percentage_foreign_born,
         CAST(race_count AS DOUBLE) / NULLIF(total, 0) * 100.0 AS race_share
  FROM demo_filled
),
demographics AS (
  SELECT "State", state_code, median_age, percentage_male, percentage_female,
         percentage_veterans, percentage_foreign_born,
         coalesce(avg(race_share) FILTER (WHERE race = 'Afroamerican'), 0.0) AS "Afroamerican",
         coalesce(avg(race_share) FILTER (WHERE race = 'Asian'), 0.0) AS "Asian",
         coalesce(avg(race_share) FILTER (WHERE race = 'Latino'), 0.0) AS "Latino",
         coalesce(avg(race_share) FILTER (WHERE race = 'Native'), 0.0) AS "Native",
         coalesce(avg(race_share) FILTER (WHERE race = 'White'), 0.0) AS "White"
  FROM demo_shares
  WHERE median_age IS NOT NULL AND percentage_male IS NOT NULL
    AND percentage_female IS NOT NULL AND percentage_veterans IS NOT NULL
    AND percentage_foreign_born IS NOT NULL
  GROUP BY "State", state_code, median_age, percentage_male, percentage_female,
           percentage_veterans, percentage_foreign_born
)"""

DEMOGRAPHICS_TABLE_SQL = "SELECT * FROM demographics"
