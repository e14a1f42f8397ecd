"""Codebooks: code-to-label tables for states, ports, countries, modes and visas.

All codebooks arrive in one long table of ``(section, entry_key,
entry_value)`` rows. The state section maps a state name to its code and is
turned around here, so every section reads as ``code -> label``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.operators.lookups import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS

STATES = "us_state_code"
PORTS = "city_codes"
COUNTRIES = "immigration_codes"
TRAVEL_MODES = "travel_modes"
VISA_CATEGORIES = "visa_categories"

# Sections stored as name -> code rather than code -> label.
NAME_TO_CODE_SECTIONS = (STATES,)


def _turned_around(code_lookup: DataFrame) -> DataFrame:
    flipped = F.col("section").isin(*NAME_TO_CODE_SECTIONS)
    return code_lookup.select(
        "section",
        F.when(flipped, F.col("entry_value")).otherwise(F.col("entry_key")).alias("code"),
        F.when(flipped, F.col("entry_key")).otherwise(F.col("entry_value")).alias("label"),
    )


def codebook_entries(code_lookup: DataFrame) -> DataFrame:
    """One ``(section, code, label)`` row per input row.

    Codes and labels are kept exactly, padding included. If two rows of one
    section give the same code, evaluating the result fails rather than
    silently picking one label.
    """
    per_code = Window.partitionBy("section", "code")
    return _turned_around(code_lookup).withColumn(
        "__copies", F.count(F.lit(1)).over(per_code)).select(
        "section",
        F.when(F.col("__copies") > 1,
               F.raise_error(F.concat(F.lit("repeated code in codebook section "),
                                      F.col("section"), F.lit(": "), F.col("code"))))
        .otherwise(F.col("code")).alias("code"),
        "label",
    )


def read_codebook_json(spark: SparkSession, path: str) -> DataFrame:
    """Read codebooks kept as one JSON object, which may span many lines.

    Each top-level field is a section mapping keys to values; the result has
    the ``(section, entry_key, entry_value)`` layout of the codebook table.
    Names are kept as they stand, also if they differ only in case.
    """
    sections = F.from_json("value", "map<string,map<string,string>>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(F.explode(sections).alias("section", "entries")) \
        .select("section", F.explode("entries").alias("entry_key", "entry_value"))


@dataclass(frozen=True)
class Codebooks:
    """All sections of one codebook table, ready for joins.

    The size of the whole table is checked once; every section of a table
    within the bound is then hinted for broadcast, so decoding is a
    map-side hash lookup with no shuffle of the large side.
    """

    entries: DataFrame
    broadcastable: bool

    @classmethod
    def from_code_lookup(cls, code_lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                         max_bytes: int = BROADCAST_MAX_BYTES) -> "Codebooks":
        """Check the codebook once, then keep its sections as plain lookups.

        One small aggregate finds the row count, the text size and any code
        repeated within a section; a repeat fails here, before any job uses
        the codebook, instead of silently picking one label. Sections are
        hinted for broadcast only when the whole table is within both
        ``max_rows`` and ``max_bytes``.
        """
        entries = _turned_around(code_lookup)
        text_bytes = F.coalesce(F.octet_length("code"), F.lit(0)) + F.coalesce(
            F.octet_length("label"), F.lit(0))
        stats = entries.groupBy("section", "code").agg(
            F.count(F.lit(1)).alias("n"), F.sum(text_bytes).alias("b")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("b"), F.lit(0)).alias("bytes"),
            F.coalesce(F.max("n"), F.lit(0)).alias("copies")).first()
        if stats["copies"] > 1:
            raise ValueError("repeated code within a codebook section")
        return cls(entries, stats["rows"] <= max_rows and stats["bytes"] <= max_bytes)

    def section(self, name: str) -> DataFrame:
        """``(code, label)`` rows of one section."""
        book = self.entries.filter(F.col("section") == F.lit(name)).select("code", "label")
        return F.broadcast(book) if self.broadcastable else book


# Reference SQL (DuckDB) over the codebook table: one section per view.
STATE_CODES_SQL = ("states AS (SELECT entry_value AS code, entry_key AS name "
                   "FROM code_lookup WHERE section = 'us_state_code')")
PORT_CODES_SQL = ("ports AS (SELECT entry_key AS code, entry_value AS label "
                  "FROM code_lookup WHERE section = 'city_codes')")
COUNTRY_CODES_SQL = ("countries AS (SELECT entry_key AS code, entry_value AS label "
                     "FROM code_lookup WHERE section = 'immigration_codes')")
CODEBOOK_ENTRIES_SQL = """
SELECT section,
       CASE WHEN section = 'us_state_code' THEN entry_value ELSE entry_key END AS code,
       CASE WHEN section = 'us_state_code' THEN entry_key ELSE entry_value END AS label
FROM code_lookup
"""
