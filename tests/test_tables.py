"""Hand-computed cases for the arrivals, demographics, airports and fact tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from portolan.plans.airports import airports_table, parse_failures
from portolan.plans.arrivals import arrivals_table, arrivals_wide, drop_reasons, quarantine
from portolan.plans.demographics import demographics_table
from portolan.plans.fact import arrivals_fact
from portolan.sources.codebooks import Codebooks, codebook_entries
from tests import fixtures as fx


@pytest.fixture()
def books(spark):
    return Codebooks.from_code_lookup(fx.code_lookup(spark))


def test_codebook_entries_turn_states_around(spark):
    rows = {(r.section, r.code): r.label for r in codebook_entries(fx.code_lookup(spark)).collect()}
    assert rows[("us_state_code", "AA")] == "Alpha"
    assert rows[("city_codes", "P1")] == "PORT ONE  "
    assert len(rows) == len(fx.CODE_ROWS)


def test_codebook_repeated_code_fails(spark):
    rows = fx.CODE_ROWS + [("immigration_codes", "101", "ANOTHER")]
    with pytest.raises(Exception, match="repeated code"):
        codebook_entries(fx.code_lookup(spark, rows)).collect()


def test_arrivals_filters_and_decodes(spark, books):
    rows = sorted(tuple(r) for r in arrivals_table(fx.arrival_records(spark), books).collect())
    assert rows == [
        (1, 2016, 1, "NORTH", "P1", "PORT ONE  ", "AA", "Alpha"),
        (2, 2016, 1, "NORTH", "P1", "PORT ONE  ", "AA", "Alpha"),
        (3, 2016, 1, "SOUTH", "P1", "PORT ONE  ", "BB", "Beta"),
        (4, 2016, 2, "NORTH", "P1", "PORT ONE  ", "AA", "Alpha"),
    ]


def test_unknown_country_on_kept_row_fails(spark, books):
    rows = fx.ARRIVAL_ROWS[:6] + [(7.0, 2016.0, 1.0, 777.0, "AA", "P1")]
    with pytest.raises(PySparkException, match="origin_country"):
        arrivals_table(fx.arrival_records(spark, rows), books).collect()


def test_unknown_country_fails_jobs_that_do_not_name_it(spark, books):
    rows = [(7.0, 2016.0, 1.0, 777.0, "AA", "P1")]
    for job in (lambda t: t.select("id").collect(), lambda t: t.count(), lambda t: t.groupBy("state_code").count().collect()):
        with pytest.raises(PySparkException, match="origin_country"):
            job(arrivals_table(fx.arrival_records(spark, rows), books))


def test_unknown_country_on_dropped_row_is_fine(spark, books):
    # Row 7 has an unknown country but also an unlisted state, so it is dropped first.
    assert arrivals_table(fx.arrival_records(spark), books).count() == 4


def test_repeated_rows_stay(spark, books):
    rows = fx.ARRIVAL_ROWS + [fx.ARRIVAL_ROWS[0]] * 3
    assert arrivals_table(fx.arrival_records(spark, rows), books).count() == 7


def test_exact_matching_of_codes(spark, books):
    rows = [(1.0, 2016.0, 1.0, 101.0, "aa", "P1"), (2.0, 2016.0, 1.0, 101.0, "AA ", "P1"),
            (3.0, 2016.0, 1.0, 101.0, "AA", "p1")]
    assert arrivals_table(fx.arrival_records(spark, rows), books).count() == 0


def test_quarantine_and_drop_reasons_cover_every_row(spark, books):
    raw = fx.arrival_records(spark)
    reasons = {r.cicid: r.reason for r in quarantine(raw, books).collect()}
    assert reasons == {5.0: "null_country", 6.0: "null_state", 7.0: "unknown_state",
                       8.0: "unknown_port"}
    totals = {(r.month, r.reason): r.records for r in drop_reasons(raw, books).collect()}
    assert sum(totals.values()) == len(fx.ARRIVAL_ROWS)
    assert totals[(1, "kept")] == 3 and totals[(2, "kept")] == 1


def test_wide_table_dates_and_codes(spark, books):
    raw = fx.arrival_records_full(spark, [
        {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94res": 101.0, "i94addr": "AA",
         "i94port": "P1", "arrdate": 20545.0, "depdate": None, "i94visa": 2.0, "i94mode": 1.0,
         "admnum": 12345678901.0, "i94bir": -1.0},
    ])
    row = arrivals_wide(raw, books).first()
    assert str(row.arrival_date) == "2016-04-01"
    assert row.departure_date is None
    assert (row.origin_code, row.visa_category, row.travel_mode) == ("101", 2, 1)
    assert row.admnum == 12345678901 and row.age == -1.0


def test_demographics_roll_up(spark, books):
    got = sorted(tuple(r) for r in demographics_table(fx.city_demographics(spark), books).collect())
    assert got == [
        ("Alpha", "AA", 35.0, 50.0, 50.0, 10.0, 20.0, 0.0, 0.0, 10.0, 0.0, 70.0),
        ("Beta", "BB", 50.0, 50.0, 50.0, 0.0, 0.0, 0.0, 10.0, 0.0, 0.0, 0.0),
        ("Delta", "ZZ", 20.0, 50.0, 50.0, 10.0, 10.0, 0.0, 0.0, 0.0, 0.0, 80.0),
        ("Delta", "ZZ", 24.0, 50.0, 50.0, 10.0, 10.0, 0.0, 25.0, 0.0, 0.0, 0.0),
    ]


def test_demographics_zero_total_row_is_left_out(spark, books):
    rows = fx.DEMOGRAPHIC_ROWS + [("Beta", "BB", "Asian", 40.0, None, None, None, None, None, 1)]
    # Beta's totals still come from its other row, so its profile is unchanged.
    got = demographics_table(fx.city_demographics(spark, rows), books)
    assert got.filter(F.col("state_code") == "BB").count() == 1


def test_airports_parse(spark):
    got = {r.ident: r for r in airports_table(fx.airport_listing(spark)).collect()}
    assert sorted(got) == ["A1", "A2", "A3", "A6"]
    assert got["A2"].elevation_ft is None
    assert got["A6"].state_code == "A"
    assert (got["A1"].x_coordinate, got["A1"].y_coordinate) == (-70.5, 40.25)


def test_airports_odd_text(spark):
    rows = [
        ("B1", "small_airport", "One", " 12 ", "US", "US-AA", "X", "L", "-70.5"),
        ("B2", "small_airport", "Two", "unknown", "US", "US-AA", "X", "L", "-70.5,40.25"),
        ("B3", "small_airport", "Three", "12d", "US", "US-AA", "X", "L", "a, b"),
    ]
    got = {r.ident: r for r in airports_table(fx.airport_listing(spark, rows)).collect()}
    assert got["B1"].elevation_ft == 12.0
    assert got["B1"].x_coordinate == got["B1"].y_coordinate == -70.5
    assert got["B2"].elevation_ft is None and got["B2"].y_coordinate == 40.25
    assert got["B3"].elevation_ft is None and got["B3"].x_coordinate is None
    problems = {(r.ident, r.problem) for r in parse_failures(fx.airport_listing(spark, rows)).collect()}
    assert problems == {("B1", "coordinates_no_comma"), ("B2", "elevation_not_number"),
                        ("B3", "elevation_not_number"), ("B3", "coordinate_not_number")}


def _fact(spark, books, airport_rows=fx.AIRPORT_ROWS, month_bound=2):
    arrivals = arrivals_table(fx.arrival_records(spark), books)
    demo = demographics_table(fx.city_demographics(spark), books)
    ports = airports_table(fx.airport_listing(spark, airport_rows))
    return arrivals_fact(arrivals.filter(F.col("month") < month_bound), demo, ports)


def test_fact_repeats_counts_per_large_airport(spark, books):
    rows = sorted((r.airport_name, r.number_immigrants, r.origin_country, r.State)
                  for r in _fact(spark, books).collect())
    assert rows == [("Alpha East", 2, "NORTH", "Alpha"), ("Alpha Intl", 2, "NORTH", "Alpha")]


def test_fact_merges_airports_equal_in_name_and_position(spark, books):
    twin = ("A7", "large_airport", "Alpha Intl", "99", "US", "US-AA", "Other", "ZZ",
            "-70.5, 40.25")
    rows = {r.airport_name: r.number_immigrants
            for r in _fact(spark, books, fx.AIRPORT_ROWS + [twin]).collect()}
    assert rows == {"Alpha Intl": 4, "Alpha East": 2}


def test_fact_all_months(spark, books):
    arrivals = arrivals_table(fx.arrival_records(spark), books)
    demo = demographics_table(fx.city_demographics(spark), books)
    ports = airports_table(fx.airport_listing(spark))
    months = sorted({(r.month, r.airport_name) for r in arrivals_fact(arrivals, demo, ports).collect()})
    assert months == [(1, "Alpha East"), (1, "Alpha Intl"), (2, "Alpha East"), (2, "Alpha Intl")]


def test_codebooks_with_repeated_code_are_rejected(spark):
    rows = fx.CODE_ROWS + [("city_codes", "P1", "PORT AGAIN")]
    with pytest.raises(ValueError, match="repeated code"):
        Codebooks.from_code_lookup(fx.code_lookup(spark, rows))


def test_large_codebook_is_not_broadcast(spark):
    assert Codebooks.from_code_lookup(fx.code_lookup(spark), max_rows=3).broadcastable is False
    assert Codebooks.from_code_lookup(fx.code_lookup(spark)).broadcastable is True


def test_fact_same_for_any_airport_bucket_count(spark, books):
    arrivals = arrivals_table(fx.arrival_records(spark), books)
    demo = demographics_table(fx.city_demographics(spark), books)
    twin = ("A7", "large_airport", "Alpha Intl", "99", "US", "US-AA", "Other", "ZZ", "-70.5, 40.25")
    ports = airports_table(fx.airport_listing(spark, fx.AIRPORT_ROWS + [twin]))
    results = [sorted(tuple(r) for r in arrivals_fact(arrivals, demo, ports, b).collect())
               for b in (1, 3, 16)]
    assert results[0] == results[1] == results[2]


def test_population_groups_races_as_delivered(spark):
    from portolan.plans.demographics import state_population
    rows = [("Alpha", "AA", "Native", 30.0, 100, 40, 60, 1, 1, 5),
            ("Alpha", "AA", "American Indian and Alaska Native", 30.0, 70, 30, 40, 1, 1, 5)]
    got = {r.state_code: r.population
           for r in state_population(fx.city_demographics(spark, rows)).collect()}
    assert got == {"AA": 100}


def test_codebook_over_byte_bound_is_not_broadcast(spark):
    assert Codebooks.from_code_lookup(fx.code_lookup(spark), max_bytes=20).broadcastable is False
