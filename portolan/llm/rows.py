"""Helpers that every corpus operator shares: row numbers, stored intermediate tables, text columns as bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from portolan.session import new_run_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back, which cuts its lineage."""
    path = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``frame`` has no such column."""
    taken = {x.lower() for x in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row(docs: DataFrame, id_col: str, text_col: str, name: str = "row") -> DataFrame:
    """``docs`` with a unique long column ``name`` that gives the document order; a column of that name is replaced.

    Ids that are unique and not null are the row numbers themselves. Otherwise
    the documents are sorted once by id (null last) and text, numbered and
    stored, so that repeated ids and repeated rows stay apart.
    """
    whole = dict(docs.dtypes)[id_col] in ("bigint", "int", "smallint", "tinyint")
    if whole and docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
        return docs.where(F.col(id_col).isNotNull()).withColumn(name, F.col(id_col).cast("long"))
    ordered = docs.orderBy(F.col(id_col).asc_nulls_last(), F.col(text_col).asc_nulls_first())
    return stored(ordered.withColumn(name, F.monotonically_increasing_id()), "numbered")


def numbered(docs: DataFrame, id_col: str, text_col: str, **more: str) -> DataFrame:
    """Columns ``row`` (see :func:`with_row`), ``doc_id``, ``text`` and those named in ``more``."""
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *(F.col(v).alias(k) for k, v in more.items()))
    return with_row(slim, "doc_id", "text").select("row", *slim.columns)


def add_column(docs: DataFrame, name: str, kind: str, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Array]],
               rows: int = 1 << 31) -> DataFrame:
    """Add column ``name`` of type ``kind`` from what ``compute`` yields for each batch; one of that name is replaced.

    Where results are large, ``rows`` keeps batches small.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: list[pa.RecordBatch] = []

        def noted() -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, rows):
                    batch = whole.slice(start, rows)
                    current[:] = [batch]
                    yield batch

        for values in compute(noted()):
            yield pa.RecordBatch.from_arrays([*current[0].columns, values], names=[*current[0].schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DataType.fromDDL(kind))]))


def as_bytes(column: pa.Array) -> list[np.ndarray]:
    """Each value of a string or binary column as an array of its bytes; null is empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        return [np.zeros(0, np.uint8)] * len(column)
    cuts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].tolist()
    values = np.frombuffer(data, np.uint8)
    return [values[a:b] for a, b in zip(cuts, cuts[1:])]
