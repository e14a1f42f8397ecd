"""Raw input tables, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from portolan import schemas
from portolan.functions import blank_to_null, nan_to_null


def raw_table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table by name with its declared schema."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(raw_table_path(source_dir, name))


def normalise_missing(df: DataFrame) -> DataFrame:
    """Blank text and floating NaN become NULL; every other value is unchanged."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(blank_to_null(field.name).alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(field.name).alias(field.name))
        else:
            cols.append(df[field.name])
    return df.select(*cols)


MONTH_NAMES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def monthly_paths(template: str, months: list[int] | None = None) -> list[str]:
    """Expand a path template with ``{month}`` (a three-letter name) to monthly inputs."""
    chosen = list(range(1, 13)) if months is None else months
    return [template.format(month=MONTH_NAMES[m - 1]) for m in chosen]


def union_months(frames: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Project each month to the same columns and append them (UNION ALL).

    Monthly files may differ in their extra columns; a column a month lacks
    is NULL.
    """
    wanted = columns or schemas.ARRIVAL_COLUMNS
    out = None
    for frame in frames:
        part = frame.select(*[c for c in wanted if c in frame.columns])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("no monthly inputs")
    return out.select(*wanted)


def read_months(spark: SparkSession, template: str, months: list[int] | None = None) -> DataFrame:
    """Admission records of the given months (all twelve by default) from one Parquet input each.

    Columns are matched by name; see :func:`monthly_paths` and :func:`union_months`.
    """
    frames = [spark.read.parquet(path) for path in monthly_paths(template, months)]
    return union_months(frames) if frames else spark.createDataFrame([], schemas.ARRIVAL_RECORDS)
