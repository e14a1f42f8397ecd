"""Where travellers are, which airports their ports belong to, and what kind of states they visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.plans.fact import PROFILE_COLUMNS
from portolan.sources.tables import sql_over_views

# The town and the state of a port label such as 'SPRINGFIELD, IL   ', parted by its last comma.
TOWN_AND_STATE = r"(?s)^(.*),([^,]*)$"


def visitors_present_daily(arrivals: DataFrame) -> DataFrame:
    """Travellers present in each destination state on each day, arrival and departure days included.

    Stays are reduced to how much the number changes per state and day, so the
    running totals work on a few rows per state however long the stays are.
    Stays without a departure, or that end before they start, are left out.
    """
    changes = F.array(
        F.struct(F.col("arrival_date").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("departure_date", 1).alias("day"), F.lit(-1).alias("change")))
    daily = (arrivals.filter(F.col("arrival_date") <= F.col("departure_date"))
             .select("state_code", F.inline(changes))
             .groupBy("state_code", "day").agg(F.sum("change").alias("change")))
    in_order = Window.partitionBy("state_code").orderBy("day")
    levels = daily.select("state_code", "day", F.sum("change").over(in_order).alias("visitors"),
                          F.lead("day").over(in_order).alias("until"))
    return levels.filter(F.col("visitors") > 0).select(
        "state_code", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "visitors")


def comparable(text: Column) -> Column:
    """Text without regard to case and outer white space; blank text is NULL."""
    return F.nullif(F.lower(F.regexp_replace(text, r"^\s+|\s+$", "")), F.lit(""))


def port_airport_match(ports: DataFrame, airports: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each port of entry with the airports of its own town, and its arrivals.

    ``ports`` has ``code`` and ``label``. A port without such an airport has
    one row without airport values; arrivals are repeated on each row of a port.
    """
    places = ports.select(
        F.col("code").alias("city_code"), F.col("label").alias("city"),
        comparable(F.regexp_extract("label", TOWN_AND_STATE, 1)).alias("__town"),
        comparable(F.regexp_extract("label", TOWN_AND_STATE, 2)).alias("__state"))
    fields = airports.select(
        comparable(F.col("municipality")).alias("__town"), comparable(F.col("state_code")).alias("__state"),
        "ident", F.col("name").alias("airport_name"), "type", "x_coordinate", "y_coordinate").distinct()
    counts = arrivals.groupBy("city_code").agg(F.count(F.lit(1)).alias("arrivals"))
    return places.join(fields, ["__town", "__state"], "left").join(counts, "city_code", "left").select(
        "city_code", "city", F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        "ident", "airport_name", "type", "x_coordinate", "y_coordinate")


def origin_destination_profile(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """The average profile of the states that travellers of each origin go to, weighed by arrivals.

    Arrivals are counted per origin and state before they meet the profiles.
    Leaves the views ``immigration`` and ``demographics`` for further queries.
    """
    means = ",\n".join(f"sum(visits * {source}) / sum(CASE WHEN {source} IS NOT NULL THEN visits END) AS {name}"
                       for source, name in PROFILE_COLUMNS.items())
    return sql_over_views(arrivals.sparkSession, {"immigration": arrivals, "demographics": demographics}, f"""
        WITH flows AS (SELECT origin_country, state_code, count(*) AS visits FROM immigration GROUP BY ALL),
        profiles AS (SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY State) AS nth FROM demographics)
        SELECT origin_country, sum(CASE WHEN nth = 1 THEN visits ELSE 0 END) AS arrivals, {means}
        FROM flows JOIN profiles USING (state_code) GROUP BY origin_country""")


# Reference SQL (DuckDB): every stay unfolded into its days.
VISITORS_PRESENT_SQL = """
SELECT state_code, CAST(moment AS DATE) AS day, count(*) AS visitors
FROM (SELECT state_code, unnest(generate_series(CAST(arrival_date AS TIMESTAMP), CAST(departure_date AS TIMESTAMP), INTERVAL 1 DAY)) AS moment
      FROM arrivals WHERE departure_date >= arrival_date)
GROUP BY ALL
"""

PORT_AIRPORTS_SQL = r"""
SELECT p.code AS city_code, p.label AS city, (SELECT count(*) FROM arrivals a WHERE a.city_code = p.code) AS arrivals,
       x.ident, x.name AS airport_name, x.type, x.x_coordinate, x.y_coordinate
FROM ports p LEFT JOIN (SELECT DISTINCT * FROM airports) x
  ON trim(x.municipality) <> '' AND p.label LIKE '%,%'
 AND lower(trim(x.municipality)) = lower(trim(regexp_replace(p.label, ',[^,]*$', '')))
 AND lower(trim(x.state_code)) = lower(trim(split_part(p.label, ',', -1)))
"""

# Every arrival beside every profile of its state.
ORIGIN_PROFILE_SQL = """
SELECT origin_country, count(DISTINCT a.nth) AS arrivals, """ + ", ".join(
    f'avg(d."{source}") AS {name}' for source, name in PROFILE_COLUMNS.items()) + """
FROM (SELECT *, row_number() OVER () AS nth FROM arrivals) a JOIN demographics d USING (state_code)
GROUP BY origin_country
"""
