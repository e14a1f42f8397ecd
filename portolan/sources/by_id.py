"""A stored table of records by id, updated by replacing the id ranges that new records fall into.

The table is plain Parquet with one partition per range of consecutive ids. Ids are
issued in time order, so new and restated records fall into few ranges and a merge
rewrites a small part of a large table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.sources.tables import exists

ID_RANGE = "id_range"

# Consecutive ids per range; admission records of this many ids fill a file of some 50 MB.
IDS_PER_RANGE = 250_000


def _range(key: str, width: int) -> Column:
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    ranged = T.StructType([*schema.fields, T.StructField(ID_RANGE, T.LongType())])
    return spark.read.schema(ranged).parquet(path) if exists(spark, path) else spark.createDataFrame([], ranged)


def read_by_id(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored records; none before the first merge."""
    return _stored(spark, path, schema).select(*schema.fieldNames())


def of_ranges(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``stored`` in the id ranges that ``new`` has; ranges are few, so no stored row is moved for it."""
    return stored.join(F.broadcast(new.select(ID_RANGE).distinct()), ID_RANGE, "left_semi")


def with_range(records: DataFrame, key: str = "cicid", width: int = IDS_PER_RANGE) -> DataFrame:
    """The records that have an id, with the range it falls into."""
    return records.filter(F.col(key).isNotNull()).withColumn(ID_RANGE, _range(key, width))


def merge_by_id(updates: DataFrame, path: str, combine: Callable[[DataFrame], DataFrame], key: str = "cicid",
                width: int = IDS_PER_RANGE) -> None:
    """Replace the id ranges of ``updates`` by ``combine`` of their stored and new records.

    Whole records are moved once, to the task that writes their range: ``combine`` is given
    them with their ``ID_RANGE``, keeps that column and groups by it besides the id. The
    stored ranges are replaced when all new ones are written, so a merge that fails while
    computing leaves them as they were. Records without an id are left out. If ``combine``
    keeps the same records whatever it is given twice, a repeated merge changes nothing.
    """
    records = new = with_range(updates, key, width)
    if exists(updates.sparkSession, path):
        records = of_ranges(_stored(updates.sparkSession, path, updates.schema), new).unionByName(new)
    rows = combine(records.repartition(ID_RANGE))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(ID_RANGE).parquet(path)
