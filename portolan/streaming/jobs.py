"""Ready-to-run streaming jobs over the admission records in a source folder.

Each job streams ``arrival_records.parquet`` from ``source_dir`` until all
of it is processed, stores its output and progress under a fresh folder in
the session's shared folder, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan import schemas
from portolan.plans.landing import read_latest
from portolan.session import new_run_folder
from portolan.sources.codebooks import Codebooks
from portolan.sources.raw import read_raw
from portolan.sources.tables import read_parquet
from portolan.streaming import arrivals as streams


def arrivals_source(source_dir: str) -> str:
    """The raw records table of ``source_dir`` as a path a file stream accepts.

    A file stream lists a folder or a glob; the braces make a one-name glob
    that matches the table whether it is a single file or a folder.
    """
    return f"{source_dir.rstrip('/')}/{{arrival_records.parquet}}"


def _books(spark: SparkSession, source_dir: str) -> Codebooks:
    return Codebooks.from_code_lookup(read_raw(spark, source_dir, "code_lookup"))


def stream_arrivals_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the records as a stream into a partitioned table, exactly once."""
    root = new_run_folder(spark, "stream-landing")
    query = streams.land_stream(streams.arrival_stream(streams.landing_session(spark), arrivals_source(source_dir)),
                                f"{root}/landed", f"{root}/checkpoint")
    query.awaitTermination()
    return read_parquet(spark, f"{root}/landed", schemas.ARRIVAL_RECORDS)


def stream_monthly_state_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep monthly arrivals per state up to date as records stream in."""
    root = new_run_folder(spark, "stream-monthly-counts")
    query = streams.monthly_state_counts_stream(
        streams.arrival_stream(spark, arrivals_source(source_dir)), _books(spark, source_dir),
        f"{root}/counts", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/counts").select(
        "year", "month", "state_code", "State", "arrivals")


def stream_arrivals_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream records into arrivals and quarantine; totals per outcome."""
    root = new_run_folder(spark, "stream-quarantine")
    query = streams.quarantine_stream(
        streams.arrival_stream(spark, arrivals_source(source_dir)), _books(spark, source_dir),
        f"{root}/arrivals", f"{root}/quarantine", f"{root}/totals", f"{root}/checkpoint")
    query.awaitTermination()
    return streams.outcome_totals(spark, f"{root}/totals")


def stream_upsert_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream records as upserts keyed by record id, latest filing wins."""
    root = new_run_folder(spark, "stream-upsert")
    query = streams.upsert_stream(streams.arrival_stream(spark, arrivals_source(source_dir)),
                                  f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return read_latest(spark, f"{root}/table")


def stream_daily_arrivals_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily arrivals by event day, each day closed after a lateness allowance."""
    root = new_run_folder(spark, "stream-daily")
    query = streams.daily_counts_stream(
        streams.arrival_stream(spark, arrivals_source(source_dir), max_files_per_trigger=None), _books(spark, source_dir),
        f"{root}/daily", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/daily").select("arrival_date", "arrivals")
