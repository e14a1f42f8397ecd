"""Admission records from SAS7BDAT files, decoded on executors.

Files arrive as rows with the whole file in a binary column, as a table of
deliveries or Spark's ``binaryFile`` source gives them, so any storage that
Spark can read will do. They are spread over tasks, and each task turns one
file at a time into rows, a chunk at once.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from portolan import schemas

# Rows decoded at once.
CHUNK_ROWS = 50_000


def _conform(chunk: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    """The declared columns, whatever their order and letter case in the file."""
    found = {name.lower(): chunk[name] for name in chunk.columns}
    out = {}
    for field in schema.fields:
        values = found.get(field.name.lower(), pd.Series(None, index=chunk.index, dtype="object"))
        if isinstance(field.dataType, T.StringType):
            text = values.astype("object").where(values.notna(), None)
            out[field.name] = text.map(lambda x: x.rstrip(" ") or None, na_action="ignore")
        else:
            out[field.name] = values.astype("float64")
    return pd.DataFrame(out, index=chunk.index)


def read_sas_files(files: DataFrame, content_col: str = "content",
                   schema: T.StructType = schemas.ARRIVAL_RECORDS) -> DataFrame:
    """One row per record of every file.

    Columns are matched by name; one that a file lacks is NULL for its
    records, and further ones are dropped. Numbers keep their value, day
    numbers too. Text loses the padding at its end, and padding alone is NULL.
    """
    tasks = files.sparkSession.sparkContext.defaultParallelism

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch[content_col]:
                with pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="latin-1",
                                 chunksize=CHUNK_ROWS) as chunks:
                    chunks.convert_dates = False
                    for chunk in chunks:
                        yield _conform(chunk, schema)

    return files.select(content_col).repartition(tasks).mapInPandas(decode, schema)
