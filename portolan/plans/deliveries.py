"""Repeated deliveries of the same records: which months changed, and which records differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions import to_int
from portolan.operators.digests import compare_digests, multiset_digests
from portolan.plans.arrivals import arrivals_table
from portolan.plans.warehouse import PARTITION_COLUMNS, Warehouse
from portolan.sources.codebooks import Codebooks
from portolan.sources.tables import computed, exists, read_parquet, replace_partitions

# Consecutive record ids that share a digest when deliveries are compared.
IDS_PER_DIGEST = 1024


def refresh_changed_months(delivered: DataFrame, books: Codebooks, root: str) -> DataFrame:
    """Bring the stored records and arrivals under ``root`` to what is ``delivered``, writing changed months only.

    Each stored month has a digest of its records, so the stored records themselves
    are not read. A month has changed if its records differ in any value or number;
    their order does not matter. A month that is no longer delivered is emptied.
    Returns, per month, the records stored before and delivered now, and whether it
    was refreshed. The first delivery fills an empty store. Digests are written last:
    a run that failed refreshes the same months again.
    """
    spark, wh = delivered.sparkSession, Warehouse(root)
    months = {"year": to_int("i94yr"), "month": to_int("i94mon")}
    now = computed(multiset_digests(delivered, months, schemas.ARRIVAL_COLUMNS))
    digests = f"{root}/digests"
    before = read_parquet(spark, digests, now.schema) if exists(spark, digests) else now.limit(0)
    report = computed(compare_digests(before, now, PARTITION_COLUMNS).select(
        *PARTITION_COLUMNS, F.col("first_rows").alias("stored_rows"), F.col("second_rows").alias("delivered_rows"), F.col("differ").alias("refreshed")))
    changed = report.filter("refreshed").select(*PARTITION_COLUMNS)
    listed = [tuple(r) for r in changed.collect()]
    if listed:
        records = delivered.select(*schemas.ARRIVAL_COLUMNS, *[c.alias(name) for name, c in months.items()]).join(F.broadcast(changed), [*PARTITION_COLUMNS], "left_semi")
        replace_partitions(records, f"{root}/records", PARTITION_COLUMNS, listed)
        replace_partitions(arrivals_table(records.drop(*PARTITION_COLUMNS), books), wh.arrivals, PARTITION_COLUMNS, listed)
        replace_partitions(now.join(changed, [*PARTITION_COLUMNS], "left_semi"), digests, PARTITION_COLUMNS, listed)
    return report


def delivery_differences(first: DataFrame, second: DataFrame, ids_per_digest: int = IDS_PER_DIGEST) -> DataFrame:
    """Every record id whose rows differ between two deliveries: ``added``, ``removed`` or ``changed``.

    Digests of id ranges are compared first. Only records in ranges that differ are
    then compared one by one.
    """
    span = {"id_range": F.floor(F.col("cicid") / F.lit(ids_per_digest))}
    sides = [x.select(*schemas.ARRIVAL_COLUMNS) for x in (first, second)]
    ranges = computed(compare_digests(*(multiset_digests(x, span, schemas.ARRIVAL_COLUMNS) for x in sides), ["id_range"]).filter("differ").select("id_range"))
    near = [x.join(ranges, span["id_range"].eqNullSafe(F.col("id_range")), "left_semi") for x in sides]
    ids = compare_digests(*(multiset_digests(x, {"cicid": F.col("cicid")}, schemas.ARRIVAL_COLUMNS) for x in near), ["cicid"])
    kind = F.when(F.col("first_rows") == 0, "added").when(F.col("second_rows") == 0, "removed").otherwise("changed")
    return ids.filter("differ").select("cicid", kind.alias("difference"), "first_rows", "second_rows")
