"""Small hand-made inputs with known answers.

All codes, names and records here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan import schemas

# Codebook: three states, one port with a padded label, two countries,
# travel modes and visa categories.
CODE_ROWS = [
    ("us_state_code", "Alpha", "AA"),
    ("us_state_code", "Beta", "BB"),
    ("us_state_code", "Gamma", "CC"),
    ("city_codes", "P1", "PORT ONE  "),
    ("immigration_codes", "101", "NORTH"),
    ("immigration_codes", "102", "SOUTH"),
    ("travel_modes", "1", "Air"),
    ("travel_modes", "2", "Sea"),
    ("visa_categories", "1", "Business"),
    ("visa_categories", "2", "Pleasure"),
]

# (cicid, i94yr, i94mon, i94res, i94addr, i94port); other fields NULL.
ARRIVAL_ROWS = [
    (1.0, 2016.0, 1.0, 101.0, "AA", "P1"),
    (2.0, 2016.0, 1.0, 101.0, "AA", "P1"),
    (3.0, 2016.0, 1.0, 102.0, "BB", "P1"),
    (4.0, 2016.0, 2.0, 101.0, "AA", "P1"),
    (5.0, 2016.0, 1.0, None, "AA", "P1"),
    (6.0, 2016.0, 1.0, 101.0, None, "P1"),
    (7.0, 2016.0, 1.0, 777.0, "ZZ", "P1"),
    (8.0, 2016.0, 1.0, 101.0, "AA", "P9"),
]

# (state, state_code, race, median_age, total, male, female, veterans, foreign_born, count)
DEMOGRAPHIC_ROWS = [
    ("Alpha", "AA", "White", 30.0, 100, 40, 60, 10, 20, 70),
    ("Alpha", "AA", "Hispanic or Latino", 30.0, 100, 40, 60, 10, 20, 40),
    ("Alpha", "AA", "White", 40.0, 300, 160, 140, 30, 60, 210),
    ("Beta", "BB", "Asian", 50.0, 50, 25, 25, None, None, 5),
    ("Gamma", "CC", "White", None, 20, 10, 10, 1, 1, 20),
    ("Delta", "ZZ", "White", 20.0, 10, 5, 5, 1, 1, 8),
    ("Delta", "ZZ", "Asian", 24.0, 20, 10, 10, 2, 2, 5),
]

# (ident, type, name, elevation_ft, iso_country, iso_region, municipality, local_code, coordinates)
AIRPORT_ROWS = [
    ("A1", "large_airport", "Alpha Intl", "10", "US", "US-AA", "Aton", "AI", "-70.5, 40.25"),
    ("A2", "large_airport", "Alpha East", None, "US", "US-AA", "Aton", "AE", "-71.5, 41.25"),
    ("A3", "small_airport", "Beta Strip", "5", "US", "US-BB", "Bton", None, "-80.5, 30.25"),
    ("A4", "heliport", "Beta Pad", "5", "US", "US-BB", "Bton", "BP", "-80.5, 30.5"),
    ("A5", "large_airport", "Abroad", "1", "CA", "CA-BB", "Cton", "AB", "-60.5, 50.25"),
    ("A6", "medium_airport", "Unassigned", "0", "US", "US-U-A", None, "UA", "0, 0"),
]


def code_lookup(spark: SparkSession, rows=CODE_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.CODE_LOOKUP)


def arrival_records(spark: SparkSession, rows=ARRIVAL_ROWS) -> DataFrame:
    names = ["cicid", "i94yr", "i94mon", "i94res", "i94addr", "i94port"]
    full = []
    for r in rows:
        values = dict(zip(names, r))
        full.append(tuple(values.get(c) for c in schemas.ARRIVAL_COLUMNS))
    return spark.createDataFrame(full, schemas.ARRIVAL_RECORDS)


def arrival_records_full(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.ARRIVAL_COLUMNS) for r in rows],
                                 schemas.ARRIVAL_RECORDS)


def city_demographics(spark: SparkSession, rows=DEMOGRAPHIC_ROWS) -> DataFrame:
    full = [(f"City{i}", s, age, m, f, t, v, fb, 2.5, code, race, cnt)
            for i, (s, code, race, age, t, m, f, v, fb, cnt) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.CITY_DEMOGRAPHICS)


def airport_listing(spark: SparkSession, rows=AIRPORT_ROWS) -> DataFrame:
    full = [(i, t, n, e, "NA", c, reg, mun, None, None, lc, xy)
            for i, t, n, e, c, reg, mun, lc, xy in rows]
    return spark.createDataFrame(full, schemas.AIRPORT_LISTING)
