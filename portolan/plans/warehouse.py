"""The warehouse: raw inputs in, four stored tables out.

Layout under one root folder::

    airports/       delimited text with a header row
    demographics/   delimited text with a header row, padding kept
    arrivals/       Parquet, partitioned by year and month
    fact/           Parquet, partitioned by year and month

Every store replaces what was there (whole tables, or only the months
written for the partitioned ones), so rerunning a build or a monthly
refresh never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan import schemas
from portolan.plans.airports import airports_table
from portolan.plans.arrivals import arrivals_table, quarantine
from portolan.plans.demographics import demographics_table
from portolan.plans.fact import arrivals_fact
from portolan.sources.codebooks import Codebooks
from portolan.sources.raw import read_raw
from portolan.sources.tables import read_csv, read_parquet, replace_partitions, write_csv, write_parquet

PARTITION_COLUMNS = ("year", "month")


@dataclass(frozen=True)
class RawInputs:
    """The four raw tables a build reads."""

    arrival_records: DataFrame
    city_demographics: DataFrame
    airport_listing: DataFrame
    code_lookup: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "RawInputs":
        """Read ``<name>.parquet`` for each raw table from ``source_dir``."""
        return cls(*(read_raw(spark, source_dir, name) for name in
                     ("arrival_records", "city_demographics", "airport_listing", "code_lookup")))

    def codebooks(self) -> Codebooks:
        return Codebooks.from_code_lookup(self.code_lookup)


@dataclass(frozen=True)
class Warehouse:
    """Paths of the stored tables under ``root``."""

    root: str

    @property
    def airports(self) -> str:
        return f"{self.root}/airports"

    @property
    def demographics(self) -> str:
        return f"{self.root}/demographics"

    @property
    def arrivals(self) -> str:
        return f"{self.root}/arrivals"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def read_airports(self, spark: SparkSession) -> DataFrame:
        return read_csv(spark, self.airports, schemas.AIRPORTS)

    def read_demographics(self, spark: SparkSession) -> DataFrame:
        return read_csv(spark, self.demographics, schemas.DEMOGRAPHICS)

    def read_arrivals(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.arrivals, schemas.ARRIVALS)

    def read_fact(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.fact, schemas.FACT)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.quarantine, schemas.QUARANTINE)


def store_arrivals(arrivals: DataFrame, path: str, replace: str = "partitions") -> None:
    """Store arrivals by year and month, replacing only the months written.

    ``replace="table"`` swaps the whole table, for a full rebuild.
    """
    write_parquet(arrivals, path, PARTITION_COLUMNS, replace=replace)


def store_arrivals_and_quarantine(raw_arrivals: DataFrame, books: Codebooks,
                                  wh: "Warehouse") -> None:
    """Store the arrivals table and, beside it, every rejected record with its reason.

    Both are written from map-only passes over the raw records; the
    quarantine is partitioned by file year and month, and together the two
    tables hold every raw record once.
    """
    store_arrivals(arrivals_table(raw_arrivals, books), wh.arrivals)
    write_parquet(quarantine(raw_arrivals, books), wh.quarantine, ("i94yr", "i94mon"),
                  replace="partitions")


def store_fact(fact: DataFrame, path: str, replace: str = "table") -> None:
    """Store the fact by year and month; ``replace`` as in ``write_parquet``."""
    write_parquet(fact, path, PARTITION_COLUMNS, replace=replace)


def build_warehouse(spark: SparkSession, raw: RawInputs, root: str) -> DataFrame:
    """Build and store airports, demographics, arrivals and the fact.

    The fact is computed from the tables as read back from storage, so it
    sees exactly what was stored. Returns one row per stored table with its
    row count as read back.
    """
    books = raw.codebooks()
    wh = Warehouse(root)
    write_csv(airports_table(raw.airport_listing), wh.airports)
    write_csv(demographics_table(raw.city_demographics, books), wh.demographics)
    store_arrivals(arrivals_table(raw.arrival_records, books), wh.arrivals, replace="table")
    store_fact(arrivals_fact(wh.read_arrivals(spark), wh.read_demographics(spark),
                             wh.read_airports(spark)), wh.fact)
    return _row_counts(spark, wh)


def _row_counts(spark: SparkSession, wh: "Warehouse") -> DataFrame:
    counts = [
        ("airports", wh.read_airports(spark)),
        ("demographics", wh.read_demographics(spark)),
        ("arrivals", wh.read_arrivals(spark)),
        ("fact", wh.read_fact(spark)),
    ]
    report = None
    for name, table in counts:
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        report = row if report is None else report.unionByName(row)
    return report


def refresh_arrival_months(raw_arrivals: DataFrame, books: Codebooks, path: str, year: int,
                           months: Sequence[int]) -> None:
    """Rebuild the stored arrivals of the given file months from raw records.

    Only those year-month partitions are replaced; all others stay as they
    were. A month without valid records ends up empty. Running it twice gives the same table. The month filter is on the
    raw file year and month, so it is pushed down to the scan.
    """
    chosen = raw_arrivals.filter((F.col("i94yr") == F.lit(float(year)))
                                 & F.col("i94mon").isin(*[float(m) for m in months]))
    replace_partitions(arrivals_table(chosen, books), path, PARTITION_COLUMNS, [(year, m) for m in months])


def refresh_warehouse_months(spark: SparkSession, raw: RawInputs, root: str, year: int,
                             months: Sequence[int]) -> DataFrame:
    """Monthly update: refresh arrivals, then the fact, for the given file months.

    Other months of both tables stay as stored. The refreshed fact months
    use the stored demographics and airports, the same tables the other
    months were built from, so the fact stays consistent across months.
    Returns the stored row count of each table, like :func:`build_warehouse`.
    """
    books = raw.codebooks()
    wh = Warehouse(root)
    refresh_arrival_months(raw.arrival_records, books, wh.arrivals, year, months)
    refresh_fact_months(wh.read_arrivals(spark), wh.read_demographics(spark),
                        wh.read_airports(spark), wh.fact, year, months)
    return _row_counts(spark, wh)


def check_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The fact quality report over the stored arrivals and fact."""
    from portolan.operators.quality import quality_report

    wh = Warehouse(root)
    return quality_report(wh.read_arrivals(spark), wh.read_fact(spark))


def refresh_fact_months(arrivals: DataFrame, demographics: DataFrame, airports: DataFrame,
                        path: str, year: int, months: Sequence[int]) -> None:
    """Recompute the stored fact for the given months only, leaving other months as stored."""
    chosen = arrivals.filter((F.col("year") == F.lit(year)) & F.col("month").isin(*months))
    replace_partitions(arrivals_fact(chosen, demographics, airports), path, PARTITION_COLUMNS, [(year, m) for m in months])


# Reference SQL (DuckDB) of the build's report, over the named subqueries
# of the four tables.
BUILD_REPORT_SQL = """
SELECT 'airports' AS table_name, count(*) AS row_count FROM airports
UNION ALL SELECT 'demographics', count(*) FROM demographics
UNION ALL SELECT 'arrivals', count(*) FROM arrivals
UNION ALL SELECT 'fact', count(*) FROM fact
"""
