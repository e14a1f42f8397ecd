"""Landing raw admission records and keeping the latest version of each record.

Landing stores the raw records unchanged except for missing values: blank
text and NaN become NULL. The landed table is partitioned by the file year
and month, and a rerun replaces the months it writes, so every input row
is stored exactly once however often the job is repeated.

Records are restated: the same ``cicid`` filed again later with corrected
fields. :func:`latest_versions` keeps, per record id, the row with the
latest filing day (``dtadfile``, text ``yyyymmdd``; NULL is oldest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan import schemas
from portolan.sources.raw import normalise_missing
from portolan.sources.by_id import ID_RANGE, IDS_PER_RANGE, merge_by_id, read_by_id
from portolan.sources.tables import read_parquet, write_parquet

LANDING_PARTITIONS = ("i94yr", "i94mon")


def land_arrivals(raw: DataFrame, path: str) -> None:
    """Normalise missing values and store by file year and month, replacing those months."""
    landed = normalise_missing(raw.select(*schemas.ARRIVAL_COLUMNS))
    write_parquet(landed, path, LANDING_PARTITIONS, replace="partitions")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.ARRIVAL_RECORDS)


def latest_versions(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per non-null ``cicid``: the row with the latest ``dtadfile``.

    Whole records are sorted once, latest first. Among different rows tied on the
    latest filing day the order of the other columns picks one, whatever order
    the rows come in. ``within`` names columns that depend on the id alone and are
    kept; records already dealt out by them are not moved again.
    """
    others = [c for c in schemas.ARRIVAL_COLUMNS if c not in ("cicid", "dtadfile")]
    latest_first = Window.partitionBy(*within, "cicid").orderBy(*[F.desc_nulls_last(c) for c in ("dtadfile", *others)])
    return (records.filter(F.col("cicid").isNotNull()).withColumn("__nth", F.row_number().over(latest_first))
            .filter(F.col("__nth") == 1).select(*schemas.ARRIVAL_COLUMNS, *within))


def merge_latest(updates: DataFrame, path: str, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Merge ``updates`` into the table at ``path`` so that each id keeps its latest version.

    Only the id ranges the updates touch are rewritten. An older version
    never replaces a newer one, and merging the same rows again changes nothing.
    """
    merge_by_id(updates.select(*schemas.ARRIVAL_COLUMNS), path, lambda records: latest_versions(records, (ID_RANGE,)), width=ids_per_range)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of every record merged so far."""
    return read_by_id(spark, path, schemas.ARRIVAL_RECORDS)


def _landed_column_sql(field) -> str:
    name = field.name
    if field.dataType.typeName() == "string":
        return (f"CASE WHEN trim({name}, ' \t\n\r\f\v') = '' THEN NULL ELSE {name} END "
                f"AS {name}")
    if field.dataType.typeName() == "double":
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    return name


# Reference SQL (DuckDB) of the landed records: blank text and NaN as NULL.
LANDED_RECORDS_SQL = ("SELECT " + ",\n       ".join(
    _landed_column_sql(f) for f in schemas.ARRIVAL_RECORDS.fields) + "\nFROM arrival_records")
