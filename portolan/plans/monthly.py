"""Monthly updates of a stored warehouse, with a log of what each month brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions import to_int
from portolan.operators.quality import quality_report
from portolan.plans.airports import airports_table
from portolan.plans.demographics import demographics_table
from portolan.plans.warehouse import (
    PARTITION_COLUMNS,
    RawInputs,
    Warehouse,
    refresh_arrival_months,
    refresh_fact_months,
)
from portolan.sources.tables import read_parquet, write_csv, write_parquet


def update_by_month(spark: SparkSession, raw: RawInputs, root: str) -> DataFrame:
    """Bring the warehouse under ``root`` up to date, one delivered month after the other.

    ``raw.arrival_records`` are the landed records, stored by file year and
    month. Each month replaces its own part of the arrivals and the fact, then
    the fact is checked as stored, and the month is logged: records delivered,
    arrivals kept, records rejected, fact rows and failed checks. A month is
    logged only when it is complete, and running it again replaces its rows.
    """
    books = raw.codebooks()
    wh = Warehouse(root)
    log = f"{root}/updates"
    write_csv(airports_table(raw.airport_listing), wh.airports)
    write_csv(demographics_table(raw.city_demographics, books), wh.demographics)
    write_parquet(spark.createDataFrame([], schemas.MONTH_LOG), log, PARTITION_COLUMNS, replace="partitions")
    delivered = (raw.arrival_records.groupBy(to_int("i94yr").alias("year"), to_int("i94mon").alias("month"))
                 .agg(F.count(F.lit(1)).alias("records")).orderBy("year", "month").collect())
    for year, month, records in delivered:
        refresh_arrival_months(raw.arrival_records, books, wh.arrivals, year, [month])
        refresh_fact_months(wh.read_arrivals(spark), wh.read_demographics(spark),
                            wh.read_airports(spark), wh.fact, year, [month])
        arrivals, fact = wh.read_arrivals(spark), wh.read_fact(spark)
        failed = quality_report(arrivals, fact).filter(~F.col("passed")).count()
        this_month = (F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))
        kept = arrivals.filter(this_month).count()
        row = (year, month, records, kept, records - kept, fact.filter(this_month).count(), failed)
        write_parquet(spark.createDataFrame([row], schemas.MONTH_LOG), log, PARTITION_COLUMNS, replace="partitions")
    return read_parquet(spark, log, schemas.MONTH_LOG)
