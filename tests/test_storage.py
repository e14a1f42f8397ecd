"""Stored tables: round trips keep values, reruns and refreshes never duplicate."""

from __future__ import annotations

import glob
import os

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from portolan import schemas
from portolan.plans import landing
from portolan.plans.arrivals import arrivals_table
from portolan.plans.demographics import demographics_table
from portolan.plans.warehouse import (
    RawInputs,
    Warehouse,
    build_warehouse,
    refresh_arrival_months,
    refresh_warehouse_months,
    store_arrivals,
)
from portolan.sources.by_id import ID_RANGE, with_range
from portolan.sources.codebooks import Codebooks, read_codebook_json
from portolan.sources.delimited import read_airports_delivery, read_demographics_delivery
from portolan.sources.raw import read_raw
from portolan.sources.tables import read_csv, write_csv, write_parquet
from tests import fixtures as fx


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_build_warehouse_twice_gives_same_tables(spark, small_dir, scratch):
    raw = RawInputs.from_folder(spark, small_dir)
    first = {r.table_name: r.row_count for r in build_warehouse(spark, raw, scratch).collect()}
    second = {r.table_name: r.row_count for r in build_warehouse(spark, raw, scratch).collect()}
    assert first == second
    assert set(first) == {"airports", "demographics", "arrivals", "fact"}
    books = raw.codebooks()
    assert first["arrivals"] == arrivals_table(raw.arrival_records, books).count()


def test_refresh_replaces_only_given_months(spark, small_dir, scratch):
    raw = RawInputs.from_folder(spark, small_dir)
    books = raw.codebooks()
    path = Warehouse(scratch).arrivals
    store_arrivals(arrivals_table(raw.arrival_records, books), path)
    before = Warehouse(scratch).read_arrivals(spark)
    others_before = _rows(before.filter(~F.col("month").isin(6, 7)))
    store_arrivals(arrivals_table(raw.arrival_records.filter(F.col("i94mon") == 6.0), books)
                   .withColumn("State", F.lit("wrong")), path)
    for _ in range(2):
        refresh_arrival_months(raw.arrival_records, books, path, 2016, [6, 7])
    after = Warehouse(scratch).read_arrivals(spark)
    assert _rows(after) == _rows(arrivals_table(raw.arrival_records, books))
    assert _rows(after.filter(~F.col("month").isin(6, 7))) == others_before


def test_landing_normalises_and_reruns_without_duplicates(spark, scratch):
    # Made-up records with blank text and NaN values.
    raw = fx.arrival_records_full(spark, [
        {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 1.0, "gender": "  ", "airline": " AB ",
         "i94bir": float("nan")},
        {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 1.0, "gender": "  ", "airline": " AB ",
         "i94bir": float("nan")},
        {"cicid": 2.0, "i94yr": 2016.0, "i94mon": 2.0, "gender": "", "visatype": "B2"},
    ])
    for _ in range(2):
        landing.land_arrivals(raw, scratch)
    landed = landing.read_landed(spark, scratch)
    rows = sorted((r.cicid, r.gender, r.airline, r.i94bir, r.visatype) for r in landed.collect())
    assert rows == [(1.0, None, " AB ", None, None), (1.0, None, " AB ", None, None),
                    (2.0, None, None, None, "B2")]


def _versions(spark):
    # Made-up record versions: id 1 restated later, id 2 repeated exactly.
    return fx.arrival_records_full(spark, [
        {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 1.0, "dtadfile": "20160105", "i94addr": "AA"},
        {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 3.0, "dtadfile": "20160302", "i94addr": "BB"},
        {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 2.0, "dtadfile": None, "i94addr": "CC"},
        {"cicid": 2.0, "i94yr": 2016.0, "i94mon": 2.0, "dtadfile": "20160201", "i94addr": "AA"},
        {"cicid": 2.0, "i94yr": 2016.0, "i94mon": 2.0, "dtadfile": "20160201", "i94addr": "AA"},
        {"cicid": None, "i94yr": 2016.0, "i94mon": 2.0, "dtadfile": "20160201", "i94addr": "AA"},
    ])


def test_latest_versions_in_any_slice_order(spark, scratch):
    records = _versions(spark)
    expected = {(r.cicid, r.i94addr) for r in landing.latest_versions(records).collect()}
    assert expected == {(1.0, "BB"), (2.0, "AA")}
    for order in ([3.0, 2.0, 1.0], [1.0, 3.0, 2.0]):
        table = f"{scratch}/t{int(order[0])}"
        landing.merge_latest(records.limit(0), table)
        assert landing.read_latest(spark, table).count() == 0
        for month in order:
            landing.merge_latest(records.filter(F.col("i94mon") == month), table)
        landing.merge_latest(records, table)
        got = landing.read_latest(spark, table)
        assert {(r.cicid, r.i94addr) for r in got.collect()} == expected
        assert got.count() == 2


def test_failed_rebuild_keeps_the_old_table(spark, scratch):
    good = spark.createDataFrame([(2016, 1, "x\ny")], "year int, month int, name string")
    bad = good.withColumn("name", F.raise_error(F.lit("no label")).cast("string"))
    for write, read in ((lambda df: write_parquet(df, f"{scratch}/p", ("year", "month")), lambda: spark.read.schema(good.schema).parquet(f"{scratch}/p")),
                        (lambda df: write_csv(df, f"{scratch}/c"), lambda: read_csv(spark, f"{scratch}/c", good.schema))):
        write(good)
        with pytest.raises(Exception, match="no label"):
            write(bad)
        assert _rows(read().select("year", "month", "name")) == [(2016, 1, "x\ny")]
        write(good)
        assert read().count() == 1


def test_refresh_empties_a_month_without_valid_records(spark, small_dir, scratch):
    raw = RawInputs.from_folder(spark, small_dir)
    wh = Warehouse(scratch)
    build_warehouse(spark, raw, scratch)
    june = raw.arrival_records.filter(F.col("i94mon") != 6.0)
    refresh_warehouse_months(spark, replace(raw, arrival_records=june), scratch, 2016, [5, 6])
    for stored in (wh.read_arrivals(spark), wh.read_fact(spark)):
        assert {r.month for r in stored.select("month").distinct().collect()} == set(range(1, 13)) - {6}


def test_demographics_text_round_trip_keeps_values(spark, scratch):
    books = Codebooks.from_code_lookup(fx.code_lookup(spark))
    rows = fx.DEMOGRAPHIC_ROWS + [(" Padded ", "ZZ", "White", 1.0 / 3.0, 7, 3, 4, 1, 1, 2)]
    table = demographics_table(fx.city_demographics(spark, rows), books)
    write_csv(table, scratch)
    write_csv(table, scratch)
    assert _rows(read_csv(spark, scratch, schemas.DEMOGRAPHICS)) == _rows(table)


def test_demographics_delivery_read_by_header(spark, scratch):
    path = f"{scratch}/demo.csv"
    with open(path, "w") as fh:
        # Made-up delivery with reordered and extra columns.
        fh.write("Race;State Code;City;State;Median Age;Male Population;Female Population;"
                 "Total Population;Number of Veterans;Foreign-born;Average Household Size;"
                 "Count;Extra\n")
        fh.write("White ;AA;Town;Alpha;33.5;10;12;22;;3;2.5;9;x\n")
    row = read_demographics_delivery(spark, path).first()
    assert row.race == "White " and row.veterans is None and row.total_population == 22
    assert row.median_age == 33.5 and row.city == "Town"


def test_airports_delivery_keeps_text(spark, scratch):
    path = f"{scratch}/airports.csv"
    with open(path, "w") as fh:
        fh.write("ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,"
                 "gps_code,iata_code,local_code,coordinates\n")
        fh.write('X1,small_airport," Say ""Hi"", Field ",,NA,US,US-AA,Town,,,,"-70.5, 40.25"\n')
    row = read_airports_delivery(spark, path).first()
    assert row.name == ' Say "Hi", Field ' and row.continent == "NA"
    assert row.elevation_ft is None and row.coordinates == "-70.5, 40.25"


def test_codebooks_from_json(spark, scratch):
    path = f"{scratch}/books.json"
    with open(path, "w") as fh:
        fh.write('{\n "us_state_code": {"Alpha": "AA", "Beta": "BB"},\n'
                 ' "city_codes": {"P1": "PORT ONE  "}\n}\n')
    rows = sorted(tuple(r) for r in read_codebook_json(spark, path).collect())
    assert rows == [("city_codes", "P1", "PORT ONE  "), ("us_state_code", "Alpha", "AA"),
                    ("us_state_code", "Beta", "BB")]


def test_arrivals_and_quarantine_hold_every_record_once(spark, small_dir, scratch):
    from portolan.plans.warehouse import store_arrivals_and_quarantine
    raw = RawInputs.from_folder(spark, small_dir)
    wh = Warehouse(scratch)
    for _ in range(2):
        store_arrivals_and_quarantine(raw.arrival_records, raw.codebooks(), wh)
    kept, rejected = wh.read_arrivals(spark).count(), wh.read_quarantine(spark).count()
    assert kept + rejected == raw.arrival_records.count()


def test_cluster_settings_scale_with_input():
    from portolan.session import cluster_settings
    small = cluster_settings(10 * 1024**2, 8)
    big = cluster_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)


def test_merge_rewrites_only_touched_id_ranges(spark, scratch):
    records = fx.arrival_records_full(spark, [
        {"cicid": float(i), "i94yr": 2016.0, "i94mon": 1.0, "dtadfile": "20160101", "i94addr": "AA"}
        for i in range(1, 31)])
    landing.merge_latest(records, scratch, ids_per_range=10)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/*/*.parquet")}
    restated = fx.arrival_records_full(spark, [
        {"cicid": 25.0, "i94yr": 2016.0, "i94mon": 2.0, "dtadfile": "20160201", "i94addr": "BB"},
        {"cicid": 26.0, "i94yr": 2016.0, "i94mon": 1.0, "dtadfile": "20151231", "i94addr": "CC"}])
    landing.merge_latest(restated, scratch, ids_per_range=10)
    after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/*/*.parquet")}
    assert {os.path.basename(os.path.dirname(f)) for f, _ in before.items() ^ after.items()} == {"id_range=2"}
    got = {r.cicid: r.i94addr for r in landing.read_latest(spark, scratch).collect()}
    assert len(got) == 30 and got[25.0] == "BB" and got[26.0] == "AA" and got[1.0] == "AA"


def test_monthly_warehouse_refresh_and_check(spark, small_dir, scratch):
    from portolan.plans.warehouse import check_warehouse
    raw = RawInputs.from_folder(spark, small_dir)
    built = _rows(build_warehouse(spark, raw, scratch))
    fact_before = _rows(Warehouse(scratch).read_fact(spark))
    for _ in range(2):
        refreshed = _rows(refresh_warehouse_months(spark, raw, scratch, 2016, [6, 7]))
    assert refreshed == built
    assert _rows(Warehouse(scratch).read_fact(spark)) == fact_before
    assert all(r.passed for r in check_warehouse(spark, scratch).collect())


def test_merge_moves_whole_records_once(spark, small_dir):
    records = with_range(read_raw(spark, small_dir, "arrival_records")).repartition(ID_RANGE)
    plan = landing.latest_versions(records, (ID_RANGE,))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_merge_sorts_whole_records_once(spark, small_dir):
    records = with_range(read_raw(spark, small_dir, "arrival_records")).repartition(ID_RANGE)
    plan = landing.latest_versions(records, (ID_RANGE,))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan
