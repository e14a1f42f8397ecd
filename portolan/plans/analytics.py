"""Questions answered from the arrivals table and its wide form.

Every answer is an aggregate over valid arrivals, repeats counted. The
heavy work is a grouped count with map-side partial aggregation, so a hot
port or state is reduced inside each task before any shuffle; rankings,
running totals and shares then work on the small aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions import text_date
from portolan.operators.lookups import decode
from portolan.operators.ranking import first_per_group, top_k, top_k_per_group
from portolan.operators.shares import count_with_share, share_within
from portolan.sources.codebooks import TRAVEL_MODES, VISA_CATEGORIES, Codebooks

OTHER = "Other"

# Trailing state code of a domestic port label such as 'SPRINGFIELD, IL   '.
PORT_STATE_PATTERN = r",\s*([A-Z]{2})\s*$"


def _count(df: DataFrame, *keys: str, name: str = "arrivals") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


# --- monthly and state-level counts -------------------------------------------------

def monthly_arrivals_by_state(arrivals: DataFrame) -> DataFrame:
    return _count(arrivals, "year", "month", "state_code", "State")


def monthly_arrivals_by_origin(arrivals: DataFrame) -> DataFrame:
    return _count(arrivals, "year", "month", "origin_country")


def arrival_flows(arrivals: DataFrame) -> DataFrame:
    """Additive counts by month, origin, actual port and destination state."""
    return _count(arrivals, "year", "month", "origin_country", "city_code", "state_code")


def top_origins_per_month(arrivals: DataFrame, k: int = 5) -> DataFrame:
    counts = _count(arrivals, "year", "month", "origin_country")
    ranked = top_k_per_group(counts, ["year", "month"],
                             [F.desc("arrivals"), F.asc("origin_country")], k)
    return ranked.select("year", "month", "rank", "origin_country", "arrivals")


def top_ports_per_state(arrivals: DataFrame, k: int = 3) -> DataFrame:
    counts = _count(arrivals, "state_code", "city_code", "city")
    ranked = top_k_per_group(counts, ["state_code"], [F.desc("arrivals"), F.asc("city_code")], k)
    return ranked.select("state_code", "rank", "city_code", "city", "arrivals")


def port_share_of_month(arrivals: DataFrame) -> DataFrame:
    counts = _count(arrivals, "year", "month", "city_code")
    return share_within(counts, ["year", "month"], "arrivals")


def state_month_over_month(arrivals: DataFrame) -> DataFrame:
    """Change against the same state's count in the previous month of the year."""
    counts = _count(arrivals, "year", "month", "state_code")
    # The count of exactly month - 1 (a range frame, so a missing month gives NULL),
    # over each state's year of aggregated rows.
    month_before = (Window.partitionBy("state_code", "year").orderBy("month")
                    .rangeBetween(-1, -1))
    with_previous = counts.withColumn("__previous", F.sum("arrivals").over(month_before))
    prev = F.when(F.col("month") == 1, F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("__previous"), F.lit(0).cast("bigint")))
    change = F.when(prev > 0, F.lit(100.0) * (F.col("arrivals") - prev) / prev)
    return with_previous.select("year", "month", "state_code", "arrivals",
                         prev.alias("previous_arrivals"), change.alias("change_pct"))


def cumulative_arrivals_by_state(arrivals: DataFrame) -> DataFrame:
    counts = _count(arrivals, "year", "month", "state_code")
    to_date = (Window.partitionBy("state_code", "year").orderBy("month")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("cumulative_arrivals", F.sum("arrivals").over(to_date))


def state_rank_per_month(arrivals: DataFrame) -> DataFrame:
    counts = _count(arrivals, "year", "month", "state_code")
    w = Window.partitionBy("year", "month").orderBy(F.desc("arrivals"))
    return counts.withColumn("rank", F.dense_rank().over(w))


def busiest_month_per_state(arrivals: DataFrame) -> DataFrame:
    """Month with the most arrivals per state; the earliest month among ties."""
    counts = _count(arrivals, "state_code", "year", "month")
    return first_per_group(counts, ["state_code"],
                           [-F.col("arrivals"), F.col("year"), F.col("month")],
                           ["year", "month", "arrivals"])


def top_cities(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """Busiest ports of entry, by port code since labels repeat."""
    counts = _count(arrivals, "city_code", "city")
    return top_k(counts, [F.desc("arrivals"), F.asc("city_code")], k).select(
        "rank", "city_code", "city", "arrivals")


def approx_heavy_ports(arrivals: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ports carrying at least ``min_share`` of all arrivals, with their counts.

    Counting per port is a single grouped count reduced map-side to at most
    one row per port and task, so the exact count is as cheap as a sketch
    and the answer has no estimation error.
    """
    counts = _count(arrivals, "city_code", "city", name="estimated_arrivals")
    total = counts.select(F.sum("estimated_arrivals")).scalar()
    return counts.filter(F.col("estimated_arrivals") >= F.lit(min_share) * total).select(
        "city_code", "city", "estimated_arrivals")


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each stored row kept independently with probability ``fraction``.

    A hash of the row's file, with its partition folders, and its place there decides, so the same seed
    gives the same sample however the scan is split, and exact repeats are
    drawn each for itself. ``records`` is a table as read from Parquet.
    """
    steps = 1_000_000
    # The folders tell files of one name apart; where the table itself lies does not matter.
    folders = F.regexp_extract("_metadata.file_path", r"((?:/[^/=]+=[^/]*)*)/[^/]*$", 1)
    place = F.xxhash64(folders, "_metadata.file_name", "_metadata.row_index", F.lit(seed))
    return records.filter(F.pmod(place, F.lit(steps)) < F.lit(round(fraction * steps)))


def entry_state_flows(arrivals: DataFrame) -> DataFrame:
    """Arrivals per month by the state of the port of entry and the destination state.

    Domestic port labels read 'CITY, ST'; the entry state is that trailing
    two-letter code, NULL for foreign or unidentified ports. ``same_state``
    tells whether travellers stayed in the state they entered (NULL when
    the entry state is unknown).
    """
    entry = F.regexp_extract(F.col("city"), PORT_STATE_PATTERN, 1)
    entry_state = F.when(entry != F.lit(""), entry)
    counts = arrivals.groupBy("year", "month", entry_state.alias("entry_state"), "state_code").agg(
        F.count(F.lit(1)).alias("arrivals"))
    return counts.withColumn("same_state", F.col("entry_state") == F.col("state_code"))


# --- per-day questions from the wide table ------------------------------------------

def daily_arrivals(wide: DataFrame) -> DataFrame:
    return _count(wide, "arrival_date")


def weekday_profile(wide: DataFrame) -> DataFrame:
    """Average arrivals per day for each weekday, 1 Monday to 7 Sunday."""
    per_day = _count(wide.filter(F.col("arrival_date").isNotNull()), "arrival_date")
    weekday = (F.weekday("arrival_date") + 1).alias("weekday")
    return per_day.groupBy(weekday).agg(
        F.sum("arrivals").alias("arrivals"), F.count(F.lit(1)).alias("days")
    ).withColumn("average_per_day", F.col("arrivals") / F.col("days"))


def peak_day_per_port(wide: DataFrame) -> DataFrame:
    """Day with the most arrivals per port; the earliest day among ties."""
    per_day = _count(wide.filter(F.col("arrival_date").isNotNull()), "city_code", "arrival_date")
    return first_per_group(per_day, ["city_code"],
                           [-F.col("arrivals"), F.col("arrival_date")],
                           ["arrival_date", "arrivals"]).select(
        "city_code", F.col("arrival_date").alias("peak_date"), "arrivals")


# --- travellers -------------------------------------------------------------------

def _stay_days() -> Column:
    return F.datediff("departure_date", "arrival_date")


def _departed_in_order(wide: DataFrame) -> DataFrame:
    return wide.filter(F.col("departure_date").isNotNull() & F.col("arrival_date").isNotNull()
                       & (F.col("departure_date") >= F.col("arrival_date")))


def with_visa_label(wide: DataFrame, books: Codebooks) -> DataFrame:
    """Replace the visa code by its label; a missing or unlisted code gives NULL."""
    coded = wide.withColumnRenamed("visa_category", "__visa_code")
    return decode(coded, F.col("__visa_code").cast("string"), books.section(VISA_CATEGORIES),
                  "visa_category")


def stay_length_distribution(wide: DataFrame) -> DataFrame:
    return _count(_departed_in_order(wide).withColumn("stay_days", _stay_days()), "stay_days")


def average_stay_by_visa_category(wide: DataFrame, books: Codebooks) -> DataFrame:
    labelled = with_visa_label(_departed_in_order(wide), books)
    return labelled.groupBy("visa_category").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.avg(_stay_days()).alias("average_stay_days"))


def overstay_by_origin(wide: DataFrame) -> DataFrame:
    """Departed travellers per origin and how many left after their admitted-until day."""
    return _overstays(wide, "origin_country")


def overstay_by_visa_type(wide: DataFrame) -> DataFrame:
    """Departed travellers per admission class and how many left after their admitted-until day."""
    return _overstays(wide, "visatype")


def _overstays(wide: DataFrame, key: str) -> DataFrame:
    until = text_date("admitted_until", "MMddyyyy")
    departed = wide.filter(F.col("departure_date").isNotNull() & until.isNotNull())
    return departed.groupBy(key).agg(
        F.count(F.lit(1)).alias("departed"),
        F.count_if(F.col("departure_date") > until).alias("overstays"),
    ).withColumn("overstay_pct", F.lit(100.0) * F.col("overstays") / F.col("departed"))


def age_band() -> Column:
    return (F.floor(F.col("age") / 10) * 10).try_cast("int").alias("age_band")


def age_band_distribution(wide: DataFrame) -> DataFrame:
    return wide.groupBy(age_band()).agg(F.count(F.lit(1)).alias("arrivals"))


def age_gender_pyramid(wide: DataFrame) -> DataFrame:
    """Male, female and other arrivals per ten-year age band (NULL age is one band)."""
    male = F.count_if(F.col("gender") == F.lit("M"))
    female = F.count_if(F.col("gender") == F.lit("F"))
    return wide.groupBy(age_band()).agg(
        male.alias("male"), female.alias("female"),
        (F.count(F.lit(1)) - male - female).alias("other"))


def gender_by_visa_category(wide: DataFrame, books: Codebooks) -> DataFrame:
    labelled = with_visa_label(wide, books)
    male = F.count_if(F.col("gender") == F.lit("M"))
    female = F.count_if(F.col("gender") == F.lit("F"))
    return labelled.groupBy("visa_category").agg(
        male.alias("male"), female.alias("female"),
        (F.count(F.lit(1)) - male - female).alias("other"))


def airline_arrivals(wide: DataFrame, k: int = 20) -> DataFrame:
    air = wide.filter((F.col("travel_mode") == F.lit(1)) & F.col("airline").isNotNull())
    return top_k(_count(air, "airline"), [F.desc("arrivals"), F.asc("airline")], k).select(
        "rank", "airline", "arrivals")


def origin_gender_mix(wide: DataFrame) -> DataFrame:
    counts = wide.groupBy("origin_country").agg(
        F.count_if(F.col("gender") == F.lit("M")).alias("male"),
        F.count_if(F.col("gender") == F.lit("F")).alias("female"))
    both = F.col("male") + F.col("female")
    return counts.withColumn("female_share", F.when(both > 0, F.lit(100.0) * F.col("female") / both))


def gender_distribution(wide: DataFrame) -> DataFrame:
    return count_with_share(wide, ["gender"])


def visa_type_distribution(wide: DataFrame) -> DataFrame:
    return count_with_share(wide, ["visatype"])


def visa_category_distribution(wide: DataFrame, books: Codebooks) -> DataFrame:
    return count_with_share(with_visa_label(wide, books), ["visa_category"])


def travel_mode_decoded(wide: DataFrame, books: Codebooks) -> DataFrame:
    labelled = decode(wide.withColumnRenamed("travel_mode", "__mode_code"),
                      F.col("__mode_code").cast("string"), books.section(TRAVEL_MODES),
                      "travel_mode", on_missing="default", default=OTHER)
    return _count(labelled, "travel_mode")


def average_age(wide: DataFrame) -> DataFrame:
    return wide.agg(F.avg("age").alias("average_age"), F.count("age").alias("with_age"))


def average_age_by_origin(wide: DataFrame) -> DataFrame:
    return wide.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("age").alias("with_age"),
        F.avg("age").alias("average_age"))


def average_age_by_state(wide: DataFrame) -> DataFrame:
    return wide.groupBy("state_code", "State").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("age").alias("with_age"),
        F.avg("age").alias("average_age"))


def approx_distinct_admissions(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact arrivals and a HyperLogLog++ estimate of distinct admission numbers per month.

    The sketch state is a few kilobytes per month however large the feed,
    and repeats of a number never change it.
    """
    return wide.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.approx_count_distinct("admnum", rsd).alias("distinct_admissions"))


def approx_age_quantiles(wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of age per origin.

    ``percentile_approx`` keeps a bounded summary per group; with
    ``accuracy`` 10,000 the rank error is at most 0.0001 of the group size.
    """
    aged = wide.filter(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return aged.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("with_age"), q.alias("__q")
    ).select("origin_country", "with_age", F.col("__q")[0].alias("median_age"),
             F.col("__q")[1].alias("p90_age"))


# --- states against demographics -----------------------------------------------------

def arrivals_per_capita(arrivals: DataFrame, population: DataFrame) -> DataFrame:
    """Arrivals per thousand residents; ``population`` has state_code and population."""
    per_state = _count(arrivals, "state_code", "State")
    joined = per_state.join(population, "state_code")
    return joined.select(
        "state_code", "State", "arrivals", "population",
        F.when(F.col("population") != 0,
               F.lit(1000.0) * F.col("arrivals") / F.col("population")).alias("arrivals_per_1000"))


def state_arrival_profile(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Each state's arrivals beside every demographic profile row of the state."""
    per_state = _count(arrivals, "state_code")
    return per_state.join(demographics, "state_code").select(
        "state_code", "State", "arrivals", "median_age", "percentage_male",
        "percentage_foreign_born")


# Reference SQL (DuckDB) of the answers, over the named subquery ``arrivals``
# (valid records in the wide layout) and, where needed, ``demographics``.
MONTHLY_ARRIVALS_BY_STATE_SQL = """
SELECT year, month, state_code, "State", count(*) AS arrivals FROM arrivals GROUP BY ALL
"""
MONTHLY_ARRIVALS_BY_ORIGIN_SQL = """
SELECT year, month, origin_country, count(*) AS arrivals FROM arrivals GROUP BY ALL
"""
ARRIVAL_FLOWS_SQL = """
SELECT year, month, origin_country, city_code, state_code, count(*) AS arrivals
FROM arrivals GROUP BY ALL
"""
TOP_ORIGINS_PER_MONTH_SQL = """
SELECT year, month, CAST(rank AS INTEGER) AS rank, origin_country, arrivals FROM (
  SELECT year, month, origin_country, count(*) AS arrivals,
         row_number() OVER (PARTITION BY year, month
                            ORDER BY count(*) DESC, origin_country ASC) AS rank
  FROM arrivals GROUP BY year, month, origin_country) WHERE rank <= 5
"""
TOP_PORTS_PER_STATE_SQL = """
SELECT state_code, CAST(rank AS INTEGER) AS rank, city_code, city, arrivals FROM (
  SELECT state_code, city_code, city, count(*) AS arrivals,
         row_number() OVER (PARTITION BY state_code ORDER BY count(*) DESC, city_code) AS rank
  FROM arrivals GROUP BY state_code, city_code, city) WHERE rank <= 3
"""
PORT_SHARE_OF_MONTH_SQL = """
SELECT year, month, city_code, count(*) AS arrivals,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM arrivals GROUP BY year, month, city_code
"""
STATE_MONTH_OVER_MONTH_SQL = """
WITH c AS (SELECT year, month, state_code, count(*) AS arrivals FROM arrivals GROUP BY ALL)
SELECT c.year, c.month, c.state_code, c.arrivals,
       CASE WHEN c.month = 1 THEN NULL ELSE coalesce(p.arrivals, 0) END AS previous_arrivals,
       CASE WHEN c.month = 1 OR coalesce(p.arrivals, 0) = 0 THEN NULL
            ELSE 100.0 * (c.arrivals - p.arrivals) / p.arrivals END AS change_pct
FROM c LEFT JOIN c p
  ON p.year = c.year AND p.month = c.month - 1 AND p.state_code = c.state_code
"""
CUMULATIVE_ARRIVALS_BY_STATE_SQL = """
WITH c AS (SELECT year, month, state_code, count(*) AS arrivals FROM arrivals GROUP BY ALL)
SELECT year, month, state_code, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY state_code, year ORDER BY month
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_arrivals
FROM c
"""
STATE_RANK_PER_MONTH_SQL = """
SELECT year, month, state_code, count(*) AS arrivals,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY count(*) DESC) AS INTEGER)
         AS rank
FROM arrivals GROUP BY year, month, state_code
"""
BUSIEST_MONTH_PER_STATE_SQL = """
SELECT state_code, year, month, arrivals FROM (
  SELECT state_code, year, month, count(*) AS arrivals,
         row_number() OVER (PARTITION BY state_code ORDER BY count(*) DESC, year, month) AS r
  FROM arrivals GROUP BY state_code, year, month) WHERE r = 1
"""
TOP_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, city_code) AS INTEGER) AS rank,
       city_code, city, arrivals
FROM (SELECT city_code, city, count(*) AS arrivals FROM arrivals GROUP BY ALL)
ORDER BY arrivals DESC, city_code LIMIT 10
"""
APPROX_HEAVY_PORTS_SQL = """
SELECT city_code, city, count(*) AS estimated_arrivals FROM arrivals GROUP BY ALL
HAVING count(*) >= 0.01 * (SELECT count(*) FROM arrivals)
"""
ARRIVALS_PER_CAPITA_SQL = """
WITH pop AS (
  SELECT state_code, max(total) AS population FROM (
    SELECT state, state_code, race, coalesce(sum(total_population), 0) AS total
    FROM city_demographics
    WHERE state IS NOT NULL AND state_code IS NOT NULL AND race IS NOT NULL
    GROUP BY ALL) GROUP BY state_code),
a AS (SELECT state_code, "State", count(*) AS arrivals FROM arrivals GROUP BY ALL)
SELECT a.state_code, a."State", a.arrivals, CAST(pop.population AS BIGINT) AS population,
       CASE WHEN pop.population = 0 THEN NULL
            ELSE 1000.0 * a.arrivals / pop.population END AS arrivals_per_1000
FROM a JOIN pop ON a.state_code = pop.state_code
"""
STATE_ARRIVAL_PROFILE_SQL = """
SELECT a.state_code, d."State", a.arrivals, d.median_age, d.percentage_male,
       d.percentage_foreign_born
FROM (SELECT state_code, count(*) AS arrivals FROM arrivals GROUP BY ALL) a
JOIN demographics d ON a.state_code = d.state_code
"""
DAILY_ARRIVALS_SQL = """
SELECT arrival_date, count(*) AS arrivals FROM arrivals GROUP BY ALL
"""
WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow(arrival_date) AS INTEGER) AS weekday, count(*) AS arrivals,
       count(DISTINCT arrival_date) AS days,
       count(*) / count(DISTINCT arrival_date) AS average_per_day
FROM arrivals WHERE arrival_date IS NOT NULL GROUP BY 1
"""
PEAK_DAY_PER_PORT_SQL = """
SELECT city_code, arrival_date AS peak_date, arrivals FROM (
  SELECT city_code, arrival_date, count(*) AS arrivals,
         row_number() OVER (PARTITION BY city_code ORDER BY count(*) DESC, arrival_date) AS r
  FROM arrivals WHERE arrival_date IS NOT NULL GROUP BY city_code, arrival_date) WHERE r = 1
"""
STAY_LENGTH_DISTRIBUTION_SQL = """
SELECT CAST(departure_date - arrival_date AS INTEGER) AS stay_days, count(*) AS arrivals
FROM arrivals WHERE departure_date IS NOT NULL AND departure_date >= arrival_date GROUP BY 1
"""
AVERAGE_STAY_BY_VISA_CATEGORY_SQL = """
SELECT v.entry_value AS visa_category, count(*) AS travellers,
       avg(departure_date - arrival_date) AS average_stay_days
FROM arrivals a LEFT JOIN code_lookup v
  ON v.section = 'visa_categories' AND v.entry_key = CAST(a.visa_category AS VARCHAR)
WHERE departure_date IS NOT NULL AND departure_date >= arrival_date GROUP BY 1
"""
OVERSTAY_BY_ORIGIN_SQL = """
WITH d AS (
  SELECT origin_country, departure_date,
         CASE WHEN regexp_full_match(admitted_until, '[0-9]{8}')
              THEN try_strptime(admitted_until, '%m%d%Y')::DATE END AS until
  FROM arrivals)
SELECT origin_country, count(*) AS departed, count(*) FILTER (WHERE departure_date > until)
         AS overstays,
       100.0 * count(*) FILTER (WHERE departure_date > until) / count(*) AS overstay_pct
FROM d WHERE departure_date IS NOT NULL AND until IS NOT NULL GROUP BY 1
"""
AGE_BAND_DISTRIBUTION_SQL = """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS arrivals
FROM arrivals GROUP BY 1
"""
GENDER_BY_VISA_CATEGORY_SQL = """
SELECT v.entry_value AS visa_category,
       count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender = 'F') AS female,
       count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F')) AS other
FROM arrivals a LEFT JOIN code_lookup v
  ON v.section = 'visa_categories' AND v.entry_key = CAST(a.visa_category AS VARCHAR)
GROUP BY 1
"""
AIRLINE_ARRIVALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, airline) AS INTEGER) AS rank,
       airline, arrivals
FROM (SELECT airline, count(*) AS arrivals FROM arrivals
      WHERE travel_mode = 1 AND airline IS NOT NULL GROUP BY 1)
ORDER BY arrivals DESC, airline LIMIT 20
"""
ORIGIN_GENDER_MIX_SQL = """
SELECT origin_country, count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender = 'F') AS female,
       CASE WHEN count(*) FILTER (WHERE gender IN ('M', 'F')) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE gender = 'F')
                 / count(*) FILTER (WHERE gender IN ('M', 'F')) END AS female_share
FROM arrivals GROUP BY 1
"""
GENDER_DISTRIBUTION_SQL = """
SELECT gender, count(*) AS arrivals, 100.0 * count(*) / (SELECT count(*) FROM arrivals) AS share
FROM arrivals GROUP BY 1
"""
VISA_TYPE_DISTRIBUTION_SQL = """
SELECT visatype, count(*) AS arrivals,
       100.0 * count(*) / (SELECT count(*) FROM arrivals) AS share
FROM arrivals GROUP BY 1
"""
VISA_CATEGORY_DISTRIBUTION_SQL = """
SELECT v.entry_value AS visa_category, count(*) AS arrivals,
       100.0 * count(*) / (SELECT count(*) FROM arrivals) AS share
FROM arrivals a LEFT JOIN code_lookup v
  ON v.section = 'visa_categories' AND v.entry_key = CAST(a.visa_category AS VARCHAR)
GROUP BY 1
"""
TRAVEL_MODE_DECODED_SQL = """
SELECT coalesce(m.entry_value, 'Other') AS travel_mode, count(*) AS arrivals
FROM arrivals a LEFT JOIN code_lookup m
  ON m.section = 'travel_modes' AND m.entry_key = CAST(a.travel_mode AS VARCHAR)
GROUP BY 1
"""
AVERAGE_AGE_SQL = "SELECT avg(age) AS average_age, count(age) AS with_age FROM arrivals"
AVERAGE_AGE_BY_ORIGIN_SQL = """
SELECT origin_country, count(*) AS arrivals, count(age) AS with_age, avg(age) AS average_age
FROM arrivals GROUP BY 1
"""
AVERAGE_AGE_BY_STATE_SQL = """
SELECT state_code, "State", count(*) AS arrivals, count(age) AS with_age,
       avg(age) AS average_age
FROM arrivals GROUP BY 1, 2
"""
ENTRY_STATE_FLOWS_SQL = """
SELECT year, month, entry_state, state_code, count(*) AS arrivals,
       entry_state = state_code AS same_state
FROM (SELECT year, month, state_code,
             nullif(regexp_extract(city, ',\\s*([A-Z]{2})\\s*$', 1), '') AS entry_state
      FROM arrivals)
GROUP BY year, month, entry_state, state_code
"""
AGE_GENDER_PYRAMID_SQL = """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band,
       count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender = 'F') AS female,
       count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F')) AS other
FROM arrivals GROUP BY 1
"""
OVERSTAY_BY_VISA_TYPE_SQL = """
WITH d AS (
  SELECT visatype, departure_date,
         CASE WHEN regexp_full_match(admitted_until, '[0-9]{8}')
              THEN try_strptime(admitted_until, '%m%d%Y')::DATE END AS until
  FROM arrivals)
SELECT visatype, count(*) AS departed, count(*) FILTER (WHERE departure_date > until)
         AS overstays,
       100.0 * count(*) FILTER (WHERE departure_date > until) / count(*) AS overstay_pct
FROM d WHERE departure_date IS NOT NULL AND until IS NOT NULL GROUP BY 1
"""
