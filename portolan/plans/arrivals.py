"""Arrivals: from raw admission records to one row per valid arrival.

A record is valid when its address state and its country of residence are
present, the state is a listed state code and the port of entry is a listed
port code. Matching is exact: 'ab' is not 'AB'. Valid records are decoded
with three broadcast lookups in one map-only stage; nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions import day_number_to_date, to_int, to_long, whole_number_text
from portolan.operators.lookups import decode
from portolan.sources.codebooks import COUNTRIES, PORTS, STATES, Codebooks

# Why a raw record is left out of the arrivals table, in the order checked.
NULL_STATE = "null_state"
NULL_COUNTRY = "null_country"
UNKNOWN_STATE = "unknown_state"
UNKNOWN_PORT = "unknown_port"
KEPT = "kept"
REJECT_REASONS = (NULL_STATE, NULL_COUNTRY, UNKNOWN_STATE, UNKNOWN_PORT)


def decoded_arrivals(raw: DataFrame, books: Codebooks) -> DataFrame:
    """Valid raw records with all raw columns plus decoded labels.

    Adds ``State`` (state name), ``city`` (port label, padding kept),
    ``origin_code`` (country code as whole-number text) and
    ``origin_country`` (its label). A valid record whose country code has
    no label fails every job, whichever columns it uses.
    """
    present = raw.filter(F.col("i94addr").isNotNull() & F.col("i94res").isNotNull())
    with_state = decode(present, F.col("i94addr"), books.section(STATES), "State", on_missing="drop")
    with_port = decode(with_state, F.col("i94port"), books.section(PORTS), "city", on_missing="drop")
    coded = with_port.withColumn("origin_code", whole_number_text("i94res"))
    decoded = decode(coded, F.col("origin_code"), books.section(COUNTRIES), "origin_country",
                     on_missing="error")
    # Holds for every row; it keeps the label, and so its check, in plans that do not select it.
    return decoded.filter(F.col("origin_country").isNotNull())


def arrivals_table(raw: DataFrame, books: Codebooks) -> DataFrame:
    """The arrivals table: id, year, month, origin, port and state of each valid record."""
    return decoded_arrivals(raw, books).select(
        to_int("cicid").alias("id"),
        to_int("i94yr").alias("year"),
        to_int("i94mon").alias("month"),
        "origin_country",
        F.col("i94port").alias("city_code"),
        "city",
        F.col("i94addr").alias("state_code"),
        "State",
    )


def arrivals_wide(raw: DataFrame, books: Codebooks) -> DataFrame:
    """The arrivals table widened with the traveller fields analyses need.

    Same rows as :func:`arrivals_table`. Values are carried as recorded:
    no age, date or code is corrected or range-checked.
    """
    return decoded_arrivals(raw, books).select(
        to_int("cicid").alias("id"),
        to_int("i94yr").alias("year"),
        to_int("i94mon").alias("month"),
        "origin_code",
        "origin_country",
        F.col("i94port").alias("city_code"),
        "city",
        F.col("i94addr").alias("state_code"),
        "State",
        "gender",
        F.col("i94bir").alias("age"),
        to_int("i94visa").alias("visa_category"),
        "visatype",
        to_int("i94mode").alias("travel_mode"),
        day_number_to_date("arrdate").alias("arrival_date"),
        day_number_to_date("depdate").alias("departure_date"),
        F.col("dtaddto").alias("admitted_until"),
        "airline",
        to_long("admnum").alias("admnum"),
    )


def reject_reason(books: Codebooks, raw: DataFrame) -> DataFrame:
    """Raw records with a ``reason`` column: ``kept`` or the first failed rule.

    Listing checks are left joins against broadcast codebooks, so this is
    one map-only pass over the raw records.
    """
    states = books.section(STATES).select(F.col("code").alias("__state_listed"))
    ports = books.section(PORTS).select(F.col("code").alias("__port_listed"))
    flagged = (raw.join(states, F.col("i94addr") == F.col("__state_listed"), "left")
               .join(ports, F.col("i94port") == F.col("__port_listed"), "left"))
    reason = (F.when(F.col("i94addr").isNull(), F.lit(NULL_STATE))
              .when(F.col("i94res").isNull(), F.lit(NULL_COUNTRY))
              .when(F.col("__state_listed").isNull(), F.lit(UNKNOWN_STATE))
              .when(F.col("__port_listed").isNull(), F.lit(UNKNOWN_PORT))
              .otherwise(F.lit(KEPT)))
    return flagged.withColumn("reason", reason).drop("__state_listed", "__port_listed")


def quarantine(raw: DataFrame, books: Codebooks) -> DataFrame:
    """Every raw record the arrivals table rejects, all 28 columns, with its reason."""
    return (reject_reason(books, raw).filter(F.col("reason") != F.lit(KEPT))
            .select(*schemas.ARRIVAL_COLUMNS, "reason"))


def drop_reasons(raw: DataFrame, books: Codebooks) -> DataFrame:
    """Per file month, how many raw records are kept and how many dropped per reason."""
    return (reject_reason(books, raw)
            .groupBy(to_int("i94yr").alias("year"), to_int("i94mon").alias("month"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def unknown_country_rows(raw: DataFrame, books: Codebooks) -> DataFrame:
    """Records that pass the state and port filters but whose country is unlisted.

    These are exactly the records that would make the arrivals job fail.
    """
    present = raw.filter(F.col("i94addr").isNotNull() & F.col("i94res").isNotNull())
    countries = books.section(COUNTRIES).select(F.col("code").alias("__country"))
    listed = (present
              .join(books.section(STATES).select(F.col("code").alias("__s")),
                    F.col("i94addr") == F.col("__s"), "left_semi")
              .join(books.section(PORTS).select(F.col("code").alias("__p")),
                    F.col("i94port") == F.col("__p"), "left_semi"))
    return (listed.join(countries, whole_number_text("i94res") == F.col("__country"), "left_anti")
            .select("cicid", "i94res", "i94addr", "i94port"))


# Reference SQL (DuckDB): valid records in the wide layout, as a named
# subquery ``arrivals`` that the answers' reference SQL builds on.
VALID_ARRIVALS_SQL = """
arrivals AS (
  SELECT CAST(trunc(r.cicid) AS INTEGER) AS id,
         CAST(trunc(r.i94yr) AS INTEGER) AS year,
         CAST(trunc(r.i94mon) AS INTEGER) AS month,
         CAST(CAST(trunc(r.i94res) AS BIGINT) AS VARCHAR) AS origin_code,
         c.label AS origin_country,
         r.i94port AS city_code, p.label AS city,
         r.i94addr AS state_code, s.name AS "State",
         r.gender, r.i94bir AS age,
         CAST(trunc(r.i94visa) AS INTEGER) AS visa_category, r.visatype,
         CAST(trunc(r.i94mode) AS INTEGER) AS travel_mode,
         DATE '1960-01-01' + CAST(trunc(r.arrdate) AS INTEGER) AS arrival_date,
         DATE '1960-01-01' + CAST(trunc(r.depdate) AS INTEGER) AS departure_date,
         r.dtaddto AS admitted_until, r.airline,
         CAST(trunc(r.admnum) AS BIGINT) AS admnum
  FROM arrival_records r
  JOIN states s ON r.i94addr = s.code
  JOIN ports p ON r.i94port = p.code
  LEFT JOIN countries c ON CAST(CAST(trunc(r.i94res) AS BIGINT) AS VARCHAR) = c.code
  WHERE r.i94addr IS NOT NULL AND r.i94res IS NOT NULL
)"""

ARRIVALS_TABLE_SQL = """
SELECT id, year, month, origin_country, city_code, city, state_code, "State" FROM arrivals
"""

ARRIVALS_WIDE_SQL = """
SELECT id, year, month, origin_code, origin_country, city_code, city, state_code, "State",
       gender, age, visa_category, visatype, travel_mode, arrival_date, departure_date,
       admitted_until, airline, admnum
FROM arrivals
"""

# Reference SQL (DuckDB): each raw record with its outcome, first failing rule wins.
RECORD_OUTCOMES_SQL = """
outcomes AS (
  SELECT r.*,
         CASE WHEN r.i94addr IS NULL THEN 'null_state'
              WHEN r.i94res IS NULL THEN 'null_country'
              WHEN r.i94addr NOT IN (SELECT code FROM states) THEN 'unknown_state'
              WHEN r.i94port IS NULL OR r.i94port NOT IN (SELECT code FROM ports)
                THEN 'unknown_port'
              ELSE 'kept' END AS reason
  FROM arrival_records r
)"""

QUARANTINE_SQL = """
SELECT * FROM outcomes WHERE reason <> 'kept'
"""

DROP_REASONS_SQL = """
SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month, reason,
       count(*) AS records
FROM outcomes GROUP BY ALL
"""

UNKNOWN_COUNTRY_ROWS_SQL = """
SELECT r.cicid, r.i94res, r.i94addr, r.i94port
FROM arrival_records r
WHERE r.i94addr IS NOT NULL AND r.i94res IS NOT NULL
  AND r.i94addr IN (SELECT code FROM states) AND r.i94port IN (SELECT code FROM ports)
  AND CAST(CAST(trunc(r.i94res) AS BIGINT) AS VARCHAR) NOT IN (SELECT code FROM countries)
"""

OUTCOME_TOTALS_SQL = """
SELECT reason AS outcome, count(*) AS records FROM outcomes GROUP BY 1
"""
