"""Stored tables: Parquet and delimited text, written so that reruns replace.

Nothing is ever appended blindly. A table is replaced whole, or, with
``replace="partitions"``, only in the partitions present in the new data
(dynamic partition overwrite), while all others stay byte for byte. To replace
a table that exists, the new one is first computed and stored in the shared
folder and then copied, so a job that fails leaves the old table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from portolan.session import new_run_folder

# Delimited-text options that keep values exactly: no trimming of padding on
# write, quotes escaped by doubling, and only an empty field read as NULL.
_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def computed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder and read back."""
    folder = new_run_folder(df.sparkSession, "computed")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  replace: str = "table") -> None:
    """Store ``df`` as Parquet at ``path``.

    ``replace="table"`` swaps the whole table; ``replace="partitions"``
    swaps only the partitions that ``df`` holds rows for.
    """
    if replace not in ("table", "partitions"):
        raise ValueError(f"replace must be 'table' or 'partitions', not {replace!r}")
    if replace == "table" and exists(df.sparkSession, path):
        df = computed(df)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace == "partitions":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.option("partitionOverwriteMode", "static")
    elif replace == "partitions":
        raise ValueError("replace='partitions' needs partition columns")
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       partitions: Sequence[tuple[int, ...]]) -> None:
    """Make the listed partitions hold exactly the rows of ``df``, which has no others.

    A listed partition without rows is emptied; all others stay as stored.
    """
    spark = df.sparkSession
    new = computed(df)
    filled = {tuple(r) for r in new.select(*partition_by).distinct().collect()}
    write_parquet(new, path, partition_by, replace="partitions")
    nothing = spark.createDataFrame([], new.drop(*partition_by).schema)
    for values in partitions:
        if tuple(values) not in filled:
            folder = "/".join(f"{name}={value}" for name, value in zip(partition_by, values))
            nothing.write.mode("overwrite").parquet(f"{path}/{folder}")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table, with partition columns typed by ``schema``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace a delimited text table with a header row, keeping padding and quotes."""
    if exists(df.sparkSession, path):
        df = computed(df)
    df.write.mode("overwrite").options(**_CSV_WRITE).option("sep", sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read delimited text with a header into declared, positionally matched columns."""
    return (spark.read.schema(schema).options(**_CSV_READ).option("sep", sep)
            .option("enforceSchema", "false").csv(path))


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Name DataFrames as temporary views and run a SQL query over them."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query)
