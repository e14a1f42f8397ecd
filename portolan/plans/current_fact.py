"""The monthly fact, kept right while records are filed and restated.

Stored under one root folder::

    records/   the current rows of every record, by id range: what each batch added and replaced
    changes/   how much each batch changed the number of arrivals of a group
    fact/      the fact, by year and month

A restated record leaves its old group (-1) and enters its new one (+1), so only groups
whose number changed are computed again. Stored records are not written again either:
a batch adds its rows, and :func:`current_records` passes over those that later rows replace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan import schemas
from portolan.functions import to_int
from portolan.operators.digests import row_hash
from portolan.plans.arrivals import decoded_arrivals
from portolan.plans.fact import ARRIVAL_KEYS, arrivals_fact
from portolan.plans.warehouse import PARTITION_COLUMNS, Warehouse
from portolan.sources.by_id import ID_RANGE, of_ranges, with_range
from portolan.sources.codebooks import Codebooks
from portolan.sources.tables import exists, read_parquet, replace_partitions, write_parquet

CHANGES = T.StructType([*[schemas.FACT[name] for name in ARRIVAL_KEYS], T.StructField("change", T.LongType()),
                        T.StructField("load", T.StringType()), T.StructField("batch", T.StringType())])
# ``change`` is 1 for a row that became current and -1 for one that was replaced. Each attempt at a batch is a load of its own.
STORED = T.StructType([*schemas.ARRIVAL_RECORDS.fields, T.StructField("change", T.IntegerType()), T.StructField("load", T.StringType()), T.StructField(ID_RANGE, T.LongType())])
# What is needed of a stored row to replace it and to take it out of its group.
GROUPED_BY = ["cicid", "dtadfile", "i94yr", "i94mon", "i94res", "i94addr", "i94port"]


def current_rows(records: DataFrame) -> DataFrame:
    """Of each record id, the different rows with the latest filing day (null is oldest)."""
    latest = F.rank().over(Window.partitionBy("cicid").orderBy(F.desc_nulls_last("dtadfile")))
    return records.filter(F.col("cicid").isNotNull()).withColumn("__rank", latest).filter(F.col("__rank") == 1).drop("__rank").distinct()


def _added(spark: SparkSession, root: str) -> DataFrame:
    """Every row that became current in a complete load."""
    if not exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], STORED)
    complete = read_parquet(spark, f"{root}/changes", CHANGES).select("load").distinct()
    return read_parquet(spark, f"{root}/records", STORED).filter(F.col("change") == 1).join(F.broadcast(complete), "load", "left_semi")


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of all records received so far."""
    return current_rows(_added(spark, root).select(*schemas.ARRIVAL_COLUMNS))


def _row_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of ``batch`` that become current (1) and the ``stored`` ones that they replace (-1).

    Of stored rows only the columns that decide are moved; whole rows of the batch are
    moved once, to the task that writes their id range. Equal rows are told by a hash.
    """
    new = with_range(batch).withColumns({"__row": F.lit(None).cast("bigint"), "__stored": F.lit(False)})
    old = of_ranges(stored, new).select(*GROUPED_BY, ID_RANGE, row_hash(stored, schemas.ARRIVAL_COLUMNS).alias("__row"), F.lit(True).alias("__stored"))
    latest_first = Window.partitionBy(ID_RANGE, "cicid").orderBy(F.desc_nulls_last("dtadfile"), "__row", F.desc("__stored"))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_latest = F.col("dtadfile").eqNullSafe(F.first("dtadfile").over(so_far))
    was_latest = F.col("dtadfile").eqNullSafe(F.first(F.when(F.col("__stored"), F.struct("dtadfile")), ignorenulls=True).over(so_far)["dtadfile"])
    repeated = F.col("__row").eqNullSafe(F.lag("__row").over(latest_first))
    change = F.when(~F.col("__stored") & is_latest & ~repeated, 1).when(F.col("__stored") & was_latest & ~is_latest, -1)
    every = new.unionByName(old, allowMissingColumns=True).repartition(ID_RANGE)
    # New rows get their hash where they arrive: hashes do not compress.
    hashed = every.withColumn("__row", F.coalesce("__row", row_hash(batch, schemas.ARRIVAL_COLUMNS)))
    return hashed.withColumn("change", change).filter(F.col("change").isNotNull()).select(*schemas.ARRIVAL_COLUMNS, "change", ID_RANGE)


def _group_changes(rows: DataFrame, books: Codebooks) -> DataFrame:
    return (decoded_arrivals(rows, books)
            .groupBy(to_int("i94yr").alias("year"), to_int("i94mon").alias("month"), "origin_country", "State", F.col("i94addr").alias("state_code"))
            .agg(F.sum("change").alias("change")).filter(F.col("change") != 0))


def apply_batch(batch: DataFrame, name: str, books: Codebooks, demographics: DataFrame, airports: DataFrame, root: str) -> None:
    """Take a batch of records into the stored fact under ``root``.

    ``name`` tells batches apart. A batch that failed on the way is applied again under
    its name: its changes are stored before anything else and then taken as they are.
    A batch that was complete changes nothing, under whatever name it comes again.
    """
    spark = batch.sparkSession
    records, changes, fact = f"{root}/records", f"{root}/changes", Warehouse(root).fact
    this_batch = F.col("batch") == F.lit(name)
    if not exists(spark, changes) or read_parquet(spark, changes, CHANGES).filter(this_batch).isEmpty():
        load = uuid.uuid4().hex
        rows = _row_changes(_added(spark, root), batch.select(*schemas.ARRIVAL_COLUMNS))
        rows.write.partitionBy(ID_RANGE).parquet(f"{records}/load={load}")
        # A row without a group says that the load is complete, even if it changed no group.
        complete = spark.range(1).select(*[F.lit(None).cast(schemas.FACT[c].dataType).alias(c) for c in ARRIVAL_KEYS], F.lit(0).cast("bigint").alias("change"))
        of_load = read_parquet(spark, records, STORED).filter(F.col("load") == F.lit(load))
        write_parquet(_group_changes(of_load, books).unionByName(complete).withColumns({"load": F.lit(load), "batch": F.lit(name)}), changes, ("batch",), replace="partitions")

    ledger = read_parquet(spark, changes, CHANGES).filter(F.col("change") != 0)
    touched = ledger.filter(this_batch).select(*ARRIVAL_KEYS)
    numbers = ledger.join(touched, ARRIVAL_KEYS, "left_semi").groupBy(*ARRIVAL_KEYS).agg(F.sum("change").alias("source_count")).filter(F.col("source_count") > 0)
    months = touched.select(*PARTITION_COLUMNS).distinct()
    stored = read_parquet(spark, fact, schemas.FACT) if exists(spark, fact) else spark.createDataFrame([], schemas.FACT)
    untouched = stored.join(months, [*PARTITION_COLUMNS], "left_semi").join(touched, ARRIVAL_KEYS, "left_anti").select(*schemas.FACT.fieldNames())
    replace_partitions(untouched.unionByName(arrivals_fact(numbers, demographics, airports)), fact, PARTITION_COLUMNS, [tuple(m) for m in months.collect()])
