"""Streaming jobs over admission records as monthly deliveries land in a folder.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Outputs are exactly once:

* landing uses Spark's file sink, whose commit log makes readers see each
  micro-batch's files once or not at all;
* jobs that write several tables per batch use ``foreachBatch`` and store
  each batch's rows in partitions keyed by stream and batch with dynamic
  partition overwrite, so a replayed batch replaces its own earlier output,
  and that of no other stream, instead of adding to it;
* running totals live in Spark's state store and are rewritten whole.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portolan import schemas
from portolan.plans import arrivals
from portolan.plans.landing import LANDING_PARTITIONS, merge_latest
from portolan.sources.codebooks import Codebooks
from portolan.sources.raw import normalise_missing
from portolan.sources.tables import read_parquet, write_parquet

BATCH_COLUMN = "load_batch"

# Files taken per micro-batch, so a large backlog is worked off in bounded
# batches rather than in one batch as big as the backlog.
MAX_FILES_PER_TRIGGER = 256

# How many months a landing task writes side by side; the records of further ones are sorted.
MONTHS_OPEN = 36


def landing_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` whose tasks keep the files of their months open side by side.

    Otherwise a task sorts its records by month first and holds them all in memory for it.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(MONTHS_OPEN))
    return session


def arrival_stream(spark: SparkSession, source: str,
                   max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Admission records read as a stream from Parquet files under ``source``.

    ``source`` is a folder (or glob) new delivery files are added to.
    """
    reader = spark.readStream.schema(schemas.ARRIVAL_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _batch_label(checkpoint: str, batch_id: int) -> str:
    """Names a batch of the stream that keeps its progress in ``checkpoint``."""
    return f"{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}-{batch_id}"


def _start(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def land_stream(stream: DataFrame, table: str, checkpoint: str, once: bool = True
                ) -> StreamingQuery:
    """Land records with blank text and NaN as NULL, by file year and month.

    Read ``stream`` in a :func:`landing_session`, so that tasks need not sort their records by month.
    """
    writer = (normalise_missing(stream.select(*schemas.ARRIVAL_COLUMNS)).writeStream
              .format("parquet").partitionBy(*LANDING_PARTITIONS).outputMode("append"))
    return _start(writer, checkpoint, once).start(table)


def monthly_state_counts_stream(stream: DataFrame, books: Codebooks, table: str,
                                checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep valid-arrival counts per file month and state in a stored table.

    Records count toward their file month however late they arrive, so no
    watermark drops them; the state holds one row per month and state.
    """
    counts = (arrivals.arrivals_table(stream, books)
              .groupBy("year", "month", "state_code", "State")
              .agg(F.count(F.lit(1)).alias("arrivals")))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, table)

    writer = counts.writeStream.outputMode("complete").foreachBatch(store)
    return _start(writer, checkpoint, once).start()


def quarantine_stream(stream: DataFrame, books: Codebooks, arrivals_path: str,
                      quarantine_path: str, totals_path: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Split records into the arrivals table and a quarantine table with reasons.

    Each batch also stores its count per outcome, so totals are exact
    across restarts.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        label = F.lit(_batch_label(checkpoint, batch_id))
        # Not cached: each table reads only its own columns, while whole cached records take far more than their files.
        flagged = arrivals.reject_reason(books, batch).withColumn(BATCH_COLUMN, label)
        kept = flagged.filter(F.col("reason") == F.lit(arrivals.KEPT))
        valid = arrivals.arrivals_table(kept.drop("reason", BATCH_COLUMN), books)
        write_parquet(valid.withColumn(BATCH_COLUMN, label), arrivals_path,
                      ("year", "month", BATCH_COLUMN), replace="partitions")
        rejected = (flagged.filter(F.col("reason") != F.lit(arrivals.KEPT))
                    .select(*schemas.ARRIVAL_COLUMNS, "reason", BATCH_COLUMN))
        write_parquet(rejected, quarantine_path, ("i94yr", "i94mon", BATCH_COLUMN),
                      replace="partitions")
        totals = flagged.groupBy(F.col("reason").alias("outcome"), BATCH_COLUMN).agg(
            F.count(F.lit(1)).alias("records"))
        write_parquet(totals, totals_path, (BATCH_COLUMN,), replace="partitions")

    writer = stream.writeStream.foreachBatch(store)
    return _start(writer, checkpoint, once).start()


def outcome_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Records per outcome (kept or a reject reason) over all stored batches."""
    return (spark.read.parquet(totals_path).groupBy("outcome")
            .agg(F.sum("records").cast("bigint").alias("records")))


def read_stream_arrivals(spark: SparkSession, arrivals_path: str) -> DataFrame:
    return read_parquet(spark, arrivals_path, schemas.ARRIVALS)


def upsert_stream(stream: DataFrame, table: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Merge each batch into a table keyed by ``cicid``, keeping the latest filing.

    The table may hold rows already. A replayed batch changes nothing.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table)

    writer = stream.writeStream.foreachBatch(store)
    return _start(writer, checkpoint, once).start()


def daily_counts_stream(stream: DataFrame, books: Codebooks, table: str, checkpoint: str,
                        lateness_days: int = 7, once: bool = True) -> StreamingQuery:
    """Valid arrivals per arrival day, each day closed ``lateness_days`` after it.

    A day's count is written once the watermark passes its end; records for
    a closed day arrive too late and are dropped. The state holds only the
    open days. Read ``stream`` without a cap on files per batch: deliveries are
    not in order of arrival day, so each further batch of a backlog would find
    days closed by the one before.
    """
    events = (arrivals.arrivals_wide(stream, books)
              .select(F.col("arrival_date").cast("timestamp").alias("event_time"))
              .filter(F.col("event_time").isNotNull()))
    daily = (events.withWatermark("event_time", f"{lateness_days} days")
             .groupBy(F.window("event_time", "1 day"))
             .agg(F.count(F.lit(1)).alias("arrivals"))
             .select(F.col("window.start").cast("date").alias("arrival_date"), "arrivals"))
    writer = daily.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, once).start(table)
