"""Monthly updates, the dashboard table and the column profile, on small made-up records."""

from __future__ import annotations

from portolan import schemas
from portolan.plans.dashboard import dashboard_cube
from portolan.plans.monthly import update_by_month
from portolan.plans.reports import column_profile
from portolan.plans.warehouse import RawInputs, Warehouse
from tests import fixtures as fx


def _raw(spark, rows):
    return RawInputs(fx.arrival_records(spark, rows), fx.city_demographics(spark), fx.airport_listing(spark), fx.code_lookup(spark))


def test_updates_log_each_month_and_repeat_without_change(spark, scratch):
    # March has only a record with an unlisted port. Only state AA has large airports: two.
    rows = [*fx.ARRIVAL_ROWS, (9.0, 2016.0, 3.0, 101.0, "AA", "P9")]
    expected = [(2016, 1, 7, 3, 4, 2, 0), (2016, 2, 1, 1, 0, 2, 0), (2016, 3, 1, 0, 1, 0, 0)]
    wh = Warehouse(scratch)
    stored = None
    for _ in range(2):
        log = sorted(tuple(r) for r in update_by_month(spark, _raw(spark, rows), scratch).collect())
        assert log == expected
        now = [sorted(map(str, table.collect())) for table in (wh.read_arrivals(spark), wh.read_fact(spark))]
        assert stored in (None, now)
        stored = now


def test_updates_without_records_give_an_empty_log(spark, scratch):
    log = update_by_month(spark, _raw(spark, []), scratch)
    assert log.schema == schemas.MONTH_LOG and log.count() == 0


def test_dashboard_subtotals(spark):
    names = ["year", "month", "origin_country", "state_code", "city_code", "gender", "visa_category", "age"]
    rows = [
        (2016, 1, "NORTH", "AA", "P2", "M", 1, 20.0),
        (2016, 1, "NORTH", "AA", "P1", "F", 2, 40.0),
        (2016, 1, "SOUTH", "AA", "P2", None, 3, None),
        (2017, 1, "SOUTH", "BB", "P3", "X", None, None),
    ]
    types = "year int, month int, origin_country string, state_code string, city_code string, gender string, visa_category int, age double"
    cube = dashboard_cube(spark.createDataFrame(rows, types).select(*names))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in cube.collect()}
    assert got[(None, None, None, None)] == (4, 1, 1, 1, 1, 1, 30.0, "P2")
    # Both ports have one arrival: the smaller code is named.
    assert got[(2016, 1, "NORTH", "AA")] == (2, 1, 1, 1, 1, 0, 30.0, "P1")
    assert got[(None, None, "SOUTH", None)] == (2, 0, 0, 0, 0, 1, None, "P2")
    assert got[(2017, 1, None, None)] == (1, 0, 0, 0, 0, 0, None, "P3")
    assert len(got) == cube.count() == 1 + 2 + 2 + 2 + 3 + 2 + 3 + 3


def test_column_profile(spark):
    rows = [
        {"cicid": 1.0, "gender": "M", "occup": " "},
        {"cicid": 1.0, "gender": "m ", "occup": ""},
        {"cicid": float("nan"), "gender": None},
    ]
    got = {r.column_name: tuple(r)[1:] for r in column_profile(fx.arrival_records_full(spark, rows)).collect()}
    assert set(got) == set(schemas.ARRIVAL_COLUMNS)
    assert got["cicid"] == (3, 1, 1, 1.0, 1.0, None, None)
    assert got["gender"] == (3, 1, 2, None, None, 1, 2)
    assert got["occup"] == (3, 3, 0, None, None, None, None)
    empty = column_profile(fx.arrival_records(spark, [])).collect()
    assert len(empty) == 28 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, None, None, None, None)}
