"""Streaming jobs: stopping and restarting neither loses nor repeats records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from portolan import schemas
from portolan.plans.analytics import daily_arrivals, monthly_arrivals_by_state
from portolan.plans.arrivals import arrivals_table, arrivals_wide, drop_reasons
from portolan.plans.landing import latest_versions, merge_latest, read_latest
from portolan.sources.codebooks import Codebooks
from portolan.sources.raw import normalise_missing, read_raw
from portolan.sources.tables import read_parquet
from portolan.streaming import arrivals as streams


def _deliveries(spark, source_dir, folder, months):
    """Write the given file months of the raw records as separate delivery folders."""
    raw = read_raw(spark, source_dir, "arrival_records")
    for month in months:
        raw.filter(F.col("i94mon") == float(month)).write.mode("overwrite").parquet(
            f"{folder}/delivery-{month:02d}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landing_stream_restarts_exactly_once(spark, small_dir, scratch):
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    _deliveries(spark, small_dir, incoming, [3, 1])
    source = f"{incoming}/*"
    table, ck = f"{scratch}/landed", f"{scratch}/ck"
    streams.land_stream(streams.arrival_stream(spark, source, 1), table, ck).awaitTermination()
    _deliveries(spark, small_dir, incoming, [2, 12])
    # Restart over the same checkpoint: only the new deliveries are processed.
    streams.land_stream(streams.arrival_stream(spark, source, 1), table, ck).awaitTermination()
    streams.land_stream(streams.arrival_stream(spark, source, 1), table, ck).awaitTermination()
    raw = read_raw(spark, small_dir, "arrival_records").filter(F.col("i94mon").isin(1.0, 2.0, 3.0, 12.0))
    landed = read_parquet(spark, table, schemas.ARRIVAL_RECORDS)
    assert _rows(landed) == _rows(normalise_missing(raw))


def test_monthly_counts_stream_matches_batch(spark, small_dir, scratch):
    incoming = f"{scratch}/incoming"
    books = Codebooks.from_code_lookup(read_raw(spark, small_dir, "code_lookup"))
    _deliveries(spark, small_dir, incoming, [5, 6])
    table, ck = f"{scratch}/counts", f"{scratch}/ck"
    stream = streams.arrival_stream(spark, f"{incoming}/*", 1)
    streams.monthly_state_counts_stream(stream, books, table, ck).awaitTermination()
    _deliveries(spark, small_dir, incoming, [7])
    stream = streams.arrival_stream(spark, f"{incoming}/*", 1)
    streams.monthly_state_counts_stream(stream, books, table, ck).awaitTermination()
    raw = read_raw(spark, small_dir, "arrival_records").filter(F.col("i94mon").isin(5.0, 6.0, 7.0))
    expected = monthly_arrivals_by_state(arrivals_table(raw, books))
    got = spark.read.parquet(table).select(*expected.columns)
    assert _rows(got) == _rows(expected)


def test_quarantine_stream_totals_and_tables(spark, small_dir, scratch):
    incoming = f"{scratch}/incoming"
    books = Codebooks.from_code_lookup(read_raw(spark, small_dir, "code_lookup"))
    _deliveries(spark, small_dir, incoming, [1, 2, 3])
    paths = [f"{scratch}/{n}" for n in ("arrivals", "quarantine", "totals", "ck")]
    for _ in range(2):
        stream = streams.arrival_stream(spark, f"{incoming}/*", 1)
        streams.quarantine_stream(stream, books, *paths).awaitTermination()
    raw = read_raw(spark, small_dir, "arrival_records").filter(F.col("i94mon").isin(1.0, 2.0, 3.0))
    expected = {r.reason: r.records for r in
                drop_reasons(raw, books).groupBy("reason").agg(F.sum("records").alias("records"))
                .collect()}
    got = {r.outcome: r.records for r in streams.outcome_totals(spark, paths[2]).collect()}
    assert got == expected
    stored = streams.read_stream_arrivals(spark, paths[0])
    assert _rows(stored) == _rows(arrivals_table(raw, books))
    assert spark.read.parquet(paths[1]).count() == sum(v for k, v in got.items() if k != "kept")


def test_upsert_stream_keeps_latest(spark, small_dir, scratch):
    incoming = f"{scratch}/incoming"
    _deliveries(spark, small_dir, incoming, [12, 1, 6])
    table = f"{scratch}/table"
    stream = streams.arrival_stream(spark, f"{incoming}/*", 1)
    streams.upsert_stream(stream, table, f"{scratch}/ck").awaitTermination()
    raw = read_raw(spark, small_dir, "arrival_records").filter(F.col("i94mon").isin(1.0, 6.0, 12.0))
    got = read_latest(spark, table)
    expected = latest_versions(raw)
    assert got.count() == expected.count() == raw.select("cicid").distinct().count()
    key = ["cicid", "dtadfile"]
    assert _rows(got.select(*key)) == _rows(expected.select(*key))


def test_streams_add_to_tables_that_hold_rows(spark, small_dir, scratch):
    books = Codebooks.from_code_lookup(read_raw(spark, small_dir, "code_lookup"))
    raw = read_raw(spark, small_dir, "arrival_records")
    _deliveries(spark, small_dir, f"{scratch}/a", [1])
    _deliveries(spark, small_dir, f"{scratch}/b", [2])
    table = f"{scratch}/table"
    merge_latest(raw.filter(F.col("i94mon") == 1.0), table)
    streams.upsert_stream(streams.arrival_stream(spark, f"{scratch}/b/*"), table, f"{scratch}/ck").awaitTermination()
    both = raw.filter(F.col("i94mon") <= 2.0)
    assert read_latest(spark, table).count() == both.select("cicid").distinct().count()
    for name in ("a", "b"):
        paths = [f"{scratch}/{n}" for n in ("arrivals", "quarantine", "totals", f"ck-{name}")]
        streams.quarantine_stream(streams.arrival_stream(spark, f"{scratch}/{name}/*"), books, *paths).awaitTermination()
    assert sum(r.records for r in streams.outcome_totals(spark, f"{scratch}/totals").collect()) == both.count()


def test_daily_stream_closes_days_after_watermark(spark, small_dir, scratch):
    incoming = f"{scratch}/incoming"
    books = Codebooks.from_code_lookup(read_raw(spark, small_dir, "code_lookup"))
    _deliveries(spark, small_dir, incoming, [3])
    table, ck = f"{scratch}/daily", f"{scratch}/ck"
    stream = streams.arrival_stream(spark, f"{incoming}/*")
    streams.daily_counts_stream(stream, books, table, ck, lateness_days=2).awaitTermination()
    got = {r.arrival_date: r.arrivals for r in spark.read.parquet(table).collect()}
    # One batch holds every record, so nothing is late: each closed day is exact, and
    # exactly the days ending at least the allowance before the latest record are closed.
    raw = read_raw(spark, small_dir, "arrival_records").filter(F.col("i94mon") == 3.0)
    expected = {r.arrival_date: r.arrivals for r in
                daily_arrivals(arrivals_wide(raw, books)).collect()}
    latest = max(expected)
    closed = {d: n for d, n in expected.items() if (latest - d).days >= 2 + 1}
    assert got == closed and got


def test_quarantine_stream_caches_no_records(spark, small_dir, scratch, monkeypatch):
    def fail(*_, **__):
        raise AssertionError("records were cached")

    monkeypatch.setattr(type(spark.range(0)), "persist", fail)
    books = Codebooks.from_code_lookup(read_raw(spark, small_dir, "code_lookup"))
    _deliveries(spark, small_dir, f"{scratch}/incoming", [1])
    paths = [f"{scratch}/{n}" for n in ("arrivals", "quarantine", "totals", "ck")]
    streams.quarantine_stream(streams.arrival_stream(spark, f"{scratch}/incoming/*"), books, *paths).awaitTermination()
    assert streams.outcome_totals(spark, paths[2]).count() > 1


def test_landing_session_writes_months_side_by_side(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    assert int(streams.landing_session(spark).conf.get(setting)) >= 12
    assert int(spark.conf.get(setting, "0")) == 0
