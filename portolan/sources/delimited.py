"""Delimited text deliveries of demographics and airports, read by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan import schemas


def read_text_table(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Every field as text under its header name.

    Only an empty field is NULL, so 'NA' stays 'NA', and padding inside or
    around quoted values is kept. Quoted values may hold line breaks.
    """
    return (spark.read.option("header", "true").option("sep", sep).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("inferSchema", "false").option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def select_by_header(text: DataFrame, headers: dict[str, str], schema: T.StructType) -> DataFrame:
    """Pick columns by header name and cast them to the declared types.

    ``headers`` maps delivery header names to column names of ``schema``.
    A header missing from the file fails the job; extra columns are ignored.
    """
    types = {f.name: f.dataType for f in schema.fields}
    by_name = {ours: header for header, ours in headers.items()}
    missing = [h for h in headers if h not in text.columns]
    if missing:
        raise ValueError(f"delivery lacks columns {missing}")
    return text.select(*[
        (F.col(f"`{by_name[name]}`") if isinstance(types[name], T.StringType)
         else F.col(f"`{by_name[name]}`").try_cast(types[name])).alias(name)
        for name in schema.fieldNames()
    ])


def read_demographics_delivery(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """City demographics from ';'-separated text with the original headers."""
    return select_by_header(read_text_table(spark, path, sep),
                            schemas.DEMOGRAPHICS_CSV_HEADERS, schemas.CITY_DEMOGRAPHICS)


def read_airports_delivery(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The airport listing from comma-separated text, every field kept as text."""
    headers = {name: name for name in schemas.AIRPORT_LISTING.fieldNames()}
    return select_by_header(read_text_table(spark, path, sep), headers,
                            schemas.AIRPORT_LISTING)
