"""Checks and reports on the raw inputs, run before or beside the builds.

They find what the table jobs would silently drop or merge: records
without a listed code, late and restated records, implausible values,
repeated demographics rows and airports whose text does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan import schemas
from portolan.functions import day_number_to_date, text_date, to_int, whole_number_text
from portolan.operators.lookups import decode
from portolan.sources.codebooks import COUNTRIES, PORTS, STATES, Codebooks
from portolan.sources.raw import normalise_missing

OTHER_STATE = "Other"


def arrival_dates(raw: DataFrame) -> DataFrame:
    """Calendar arrival and departure dates and the stay length of every raw record."""
    return raw.select(
        "cicid",
        day_number_to_date("arrdate").alias("arrival_date"),
        day_number_to_date("depdate").alias("departure_date"),
        (F.col("depdate") - F.col("arrdate")).try_cast("int").alias("stay_days"),
    )


def state_other_bucket(raw: DataFrame, books: Codebooks) -> DataFrame:
    """Every raw record counted by address state; missing and unlisted states are 'Other'."""
    labelled = decode(raw.select("i94addr"), F.col("i94addr"), books.section(STATES), "__name")
    listed = F.col("__name").isNotNull()
    return labelled.groupBy(
        F.when(listed, F.col("i94addr")).alias("state_code"),
        F.when(listed, F.col("__name")).otherwise(F.lit(OTHER_STATE)).alias("State"),
    ).agg(F.count(F.lit(1)).alias("arrivals"))


def late_records_report(raw: DataFrame) -> DataFrame:
    """Records delivered in a monthly file other than their arrival month.

    Per (file month, arrival month): how many, and the longest gap in days
    between arrival and the day the record was filed.
    """
    arrived = day_number_to_date("arrdate")
    file_year, file_month = to_int("i94yr"), to_int("i94mon")
    late = raw.filter((file_year != F.year(arrived)) | (file_month != F.month(arrived)))
    filed = text_date("dtadfile", "yyyyMMdd")
    return late.groupBy(
        file_year.alias("file_year"), file_month.alias("file_month"),
        F.year(arrived).alias("arrival_year"), F.month(arrived).alias("arrival_month"),
    ).agg(F.count(F.lit(1)).alias("records"),
          F.max(F.datediff(filed, arrived)).alias("max_filing_lag_days"))


def record_versions(raw: DataFrame) -> DataFrame:
    """Record ids carried by more than one raw row: rows, distinct rows, latest filing.

    Rows are told apart by a hash of all columns and of which are NULL, so
    only id, hash and filing day are shuffled.
    """
    columns = [c for name in schemas.ARRIVAL_COLUMNS for c in (F.isnull(name), F.col(name))]
    distinct_rows = raw.groupBy("cicid", F.xxhash64(*columns).alias("__row")).agg(
        F.count(F.lit(1)).alias("__copies"), F.max("dtadfile").alias("__filed"))
    return (distinct_rows.groupBy("cicid").agg(
        F.sum("__copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("__filed").alias("latest_dtadfile"),
    ).filter(F.col("rows") > 1))


def codebook_coverage(raw: DataFrame, books: Codebooks) -> DataFrame:
    """Codes seen in the raw records that their codebook lacks, with record counts.

    One pass explodes the four coded fields into (field, code) pairs, counts
    them map-side, and anti-joins the small result with the codebooks.
    """
    pairs = raw.select(F.explode(F.array(
        F.struct(F.lit("i94addr").alias("field"), F.col("i94addr").alias("code")),
        F.struct(F.lit("i94port").alias("field"), F.col("i94port").alias("code")),
        F.struct(F.lit("i94res").alias("field"), whole_number_text("i94res").alias("code")),
        F.struct(F.lit("i94cit").alias("field"), whole_number_text("i94cit").alias("code")),
    )).alias("p")).select("p.field", "p.code").filter(F.col("code").isNotNull())
    counts = pairs.groupBy("field", "code").agg(F.count(F.lit(1)).alias("records"))
    field_books = None
    for field, section in (("i94addr", STATES), ("i94port", PORTS), ("i94res", COUNTRIES),
                           ("i94cit", COUNTRIES)):
        part = books.section(section).select(F.lit(field).alias("field"), "code")
        field_books = part if field_books is None else field_books.unionByName(part)
    return counts.join(field_books, ["field", "code"], "left_anti")


# Plausibility rules over raw records, in report order.
VALIDATION_RULES = (
    "departure_before_arrival",
    "age_out_of_range",
    "birth_year_mismatch",
    "file_month_mismatch",
    "missing_departure",
    "missing_gender",
)


def arrivals_validation_report(raw: DataFrame) -> DataFrame:
    """How many raw records break each plausibility rule, in one pass.

    A comparison involving NULL is not a violation. Every rule has a row,
    also when its count is 0.
    """
    arrived = day_number_to_date("arrdate")
    rules = {
        "departure_before_arrival": F.col("depdate") < F.col("arrdate"),
        "age_out_of_range": (F.col("i94bir") < 0) | (F.col("i94bir") > 120),
        "birth_year_mismatch": (F.col("i94yr") - F.col("biryear")) != F.col("i94bir"),
        "file_month_mismatch": (F.year(arrived) != F.col("i94yr"))
        | (F.month(arrived) != F.col("i94mon")),
        "missing_departure": F.col("depdate").isNull(),
        "missing_gender": F.col("gender").isNull(),
    }
    counts = raw.agg(*[F.count_if(F.coalesce(rules[r], F.lit(False))).alias(r)
                       for r in VALIDATION_RULES])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in VALIDATION_RULES
    ])).alias("v")).select("v.rule", "v.violations")


def state_name_mismatch(city_demographics: DataFrame, books: Codebooks) -> DataFrame:
    """Listed state codes whose demographics name differs from the codebook's."""
    pairs = (city_demographics.filter(F.col("state_code").isNotNull() & F.col("state").isNotNull())
             .groupBy("state_code", F.col("state").alias("demographics_name"))
             .agg(F.count(F.lit(1)).alias("city_rows")))
    named = decode(pairs, F.col("state_code"), books.section(STATES), "codebook_name",
                   on_missing="drop")
    return named.filter(F.col("demographics_name") != F.col("codebook_name")).select(
        "state_code", "codebook_name", "demographics_name", "city_rows")


def demographics_duplicates_report(city_demographics: DataFrame) -> DataFrame:
    """(city, state_code, race) combinations on more than one row: rows and distinct rows."""
    distinct_rows = (city_demographics.groupBy(*schemas.CITY_DEMOGRAPHICS.fieldNames())
                     .agg(F.count(F.lit(1)).alias("__copies")))
    return (distinct_rows.groupBy("city", "state_code", "race").agg(
        F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1))


# Reference SQL (DuckDB) over the raw tables and the codebook views.
ARRIVAL_DATES_SQL = """
SELECT cicid, DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
       DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS departure_date,
       CAST(trunc(depdate - arrdate) AS INTEGER) AS stay_days
FROM arrival_records
"""
STATE_OTHER_BUCKET_SQL = """
SELECT CASE WHEN s.code IS NULL THEN NULL ELSE r.i94addr END AS state_code,
       coalesce(s.name, 'Other') AS "State", count(*) AS arrivals
FROM arrival_records r LEFT JOIN states s ON r.i94addr = s.code GROUP BY 1, 2
"""
LATE_RECORDS_SQL = """
WITH d AS (
  SELECT CAST(trunc(i94yr) AS INTEGER) AS file_year, CAST(trunc(i94mon) AS INTEGER) AS file_month,
         DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrived,
         CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}')
              THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS filed
  FROM arrival_records)
SELECT file_year, file_month, CAST(year(arrived) AS INTEGER) AS arrival_year,
       CAST(month(arrived) AS INTEGER) AS arrival_month, count(*) AS records,
       CAST(max(filed - arrived) AS INTEGER) AS max_filing_lag_days
FROM d WHERE file_year <> year(arrived) OR file_month <> month(arrived) GROUP BY 1, 2, 3, 4
"""
RECORD_VERSIONS_SQL = """
SELECT cicid, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_records x WHERE x.cicid = r.cicid))
         AS distinct_rows,
       max(dtadfile) AS latest_dtadfile
FROM arrival_records r GROUP BY cicid HAVING count(*) > 1
"""
CODEBOOK_COVERAGE_SQL = """
WITH pairs AS (
  SELECT 'i94addr' AS field, i94addr AS code FROM arrival_records
  UNION ALL SELECT 'i94port', i94port FROM arrival_records
  UNION ALL SELECT 'i94res', CAST(CAST(trunc(i94res) AS BIGINT) AS VARCHAR) FROM arrival_records
  UNION ALL SELECT 'i94cit', CAST(CAST(trunc(i94cit) AS BIGINT) AS VARCHAR) FROM arrival_records)
SELECT field, code, count(*) AS records FROM pairs
WHERE code IS NOT NULL AND NOT (
  (field = 'i94addr' AND code IN (SELECT code FROM states))
  OR (field = 'i94port' AND code IN (SELECT code FROM ports))
  OR (field IN ('i94res', 'i94cit') AND code IN (SELECT code FROM countries)))
GROUP BY 1, 2
"""
VALIDATION_REPORT_SQL = """
WITH r AS (SELECT *, DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrived
           FROM arrival_records)
SELECT 'departure_before_arrival' AS rule, count(*) FILTER (WHERE depdate < arrdate) AS violations
FROM r
UNION ALL SELECT 'age_out_of_range', count(*) FILTER (WHERE i94bir < 0 OR i94bir > 120) FROM r
UNION ALL SELECT 'birth_year_mismatch', count(*) FILTER (WHERE i94yr - biryear <> i94bir) FROM r
UNION ALL SELECT 'file_month_mismatch',
  count(*) FILTER (WHERE year(arrived) <> i94yr OR month(arrived) <> i94mon) FROM r
UNION ALL SELECT 'missing_departure', count(*) FILTER (WHERE depdate IS NULL) FROM r
UNION ALL SELECT 'missing_gender', count(*) FILTER (WHERE gender IS NULL) FROM r
"""
STATE_NAME_MISMATCH_SQL = """
SELECT d.state_code, s.name AS codebook_name, d.state AS demographics_name, count(*) AS city_rows
FROM city_demographics d JOIN states s ON d.state_code = s.code
WHERE d.state IS NOT NULL AND d.state <> s.name GROUP BY 1, 2, 3
"""
DEMOGRAPHICS_DUPLICATES_SQL = """
SELECT city, state_code, race, count(*) AS rows,
       count(DISTINCT (city, state, median_age, male_population, female_population,
                       total_population, veterans, foreign_born, average_household_size,
                       state_code, race, race_count)) AS distinct_rows
FROM city_demographics GROUP BY city, state_code, race HAVING count(*) > 1
"""


def column_profile(records: DataFrame) -> DataFrame:
    """Per column: rows, missing values, different values and their range.

    Blank text and NaN count as missing. Numeric columns have ``min_number``
    and ``max_number``, text columns the shortest and longest length. Each
    column's different values are counted inside the tasks first, and all
    columns share one shuffle.
    """
    known = normalise_missing(records)
    cells, names = [], []
    for field in known.schema.fields:
        is_text = isinstance(field.dataType, T.StringType)
        value = F.col(field.name)
        names.append(F.lit(field.name))
        cells.append(F.struct(F.lit(field.name).alias("column_name"),
                              (F.lit(None) if is_text else value).cast("double").alias("number"),
                              (value if is_text else F.lit(None)).cast("string").alias("text")))
    values = known.select(F.inline(F.array(*cells))).groupBy("column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("records"), F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("missing"),
        F.count_if(present).alias("distinct_values"), F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.min(F.length("text")).alias("min_length"), F.max(F.length("text")).alias("max_length"))
    every = records.sparkSession.range(1).select(F.explode(F.array(*names)).alias("column_name"))
    return every.join(found, "column_name", "left").fillna(0, ["records", "missing", "distinct_values"])


def _column_profile_sql(field: T.StructField) -> str:
    name = field.name
    if isinstance(field.dataType, T.StringType):
        known = f"CASE WHEN trim({name}, ' \t\n\r\f\v') <> '' THEN {name} END"
        ranges = "NULL::DOUBLE, NULL::DOUBLE, min(length(v))::INTEGER, max(length(v))::INTEGER"
    else:
        known = f"CASE WHEN NOT isnan({name}) THEN {name} END"
        ranges = "min(v), max(v), NULL::INTEGER, NULL::INTEGER"
    return f"SELECT '{name}', count(*), count(*) - count(v), count(DISTINCT v), {ranges} FROM (SELECT {known} AS v FROM arrival_records)"


# Reference SQL (DuckDB): one aggregate per column.
COLUMN_PROFILE_SQL = (
    "SELECT * FROM (" + "\nUNION ALL ".join(map(_column_profile_sql, schemas.ARRIVAL_RECORDS.fields))
    + ") p(column_name, records, missing, distinct_values, min_number, max_number, min_length, max_length)")
