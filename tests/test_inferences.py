"""Summaries, estimates and similarity against plain calculations on made-up data."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan import schemas
from portolan.operators import similar
from portolan.operators.similar import similar_names, similar_names_of_sources
from portolan.plans import estimates, near_airports, summaries
from portolan.plans.analytics import sample_records
from portolan.sources.codebooks import Codebooks
from portolan.sources.delimited import read_text_table
from tests import fixtures as fx

DAY = datetime.date(2016, 1, 1)


def _wide(spark, rows):
    """Wide arrivals with the given fields; all others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.ARRIVALS_WIDE.fieldNames()) for r in rows], schemas.ARRIVALS_WIDE)


def test_nearest_site_anywhere_on_the_globe(spark):
    rng = random.Random(3)
    places = [(f"P{i:03}", rng.uniform(-180, 180), rng.uniform(-90, 90)) for i in range(150)] + [("east", 179.99, 5.0), ("pole", 10.0, 90.0)]
    sites = [(f"S{i:03}", rng.uniform(-180, 180), rng.choice((rng.uniform(-90, 90), rng.uniform(30, 40)))) for i in range(60)] + [("west", -179.99, 5.0), ("also west", -179.99, 5.0)]

    def gap(a, b):
        x, y, u, v = map(math.radians, (*a[1:], *b[1:]))
        return math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))

    want = {p[0]: min(sites, key=lambda s: (round(gap(p, s), 12), s[0]))[0] for p in places}
    frames = spark.createDataFrame(places, "city_code string, x double, y double"), spark.createDataFrame(sites, "ident string, x double, y double")
    assert {r.city_code: r.ident for r in near_airports.nearest(*frames).collect()} == want and want["east"] == "also west"
    assert near_airports.nearest(frames[0], frames[1].limit(0)).count() == 0


def test_arrivals_by_nearest_large_airport(spark):
    airport = lambda i, kind, town, region, at: (i, kind, f"Name {i}", None, "US", region, town, None, at)
    listing = fx.airport_listing(spark, [
        airport("S1", "small_airport", " Aton", "US-AA", "-70, 40"), airport("S2", "small_airport", "ATON", "US-AA", "-72, 40"), airport("S3", "small_airport", "Far", "US-AA", "-170, 10"),
        airport("L1", "large_airport", "Big", "US-BB", "-71, 41"), airport("L0", "large_airport", "Odd", "US-BB", "-71"), airport("L2", "large_airport", "West", "US-CC", "-120, 40")])
    ports = spark.createDataFrame([("P1", "ATON, AA  "), ("P2", "NOWHERE, CC"), ("P3", "NO STATE"), ("P4", "X, ZZ")], "code string, label string")
    rows = [(i, 2016, 1, "NORTH", port, "", "AA", "Alpha") for i, port in enumerate(["P1"] * 3 + ["P2"] * 2 + ["P3", "P4"])]
    got = near_airports.airport_arrivals_fact(spark.createDataFrame(rows, schemas.ARRIVALS), ports, listing)
    assert sorted((r.ident or "", r.unlocated_port, r.arrivals) for r in got.collect()) == [("", "P3", 1), ("", "P4", 1), ("L1", None, 3), ("L2", None, 2)]


def test_spans_from_stored_summaries(spark, scratch):
    rng = np.random.default_rng(1)
    make = lambda month, n: [{"year": 2016, "month": month, "age": None if i % 10 == 0 else float(rng.integers(1, 90)), "admnum": int(rng.integers(0, 3000))} for i in range(n)]
    months = {1: make(1, 4000), 2: make(2, 50), 4: [{"year": 2016, "month": 4, "admnum": 1}]}
    for month in (1, 2, 4):
        summaries.store_summaries(_wide(spark, months[month]), scratch)
    months[2] = make(2, 3000)
    summaries.store_summaries(_wide(spark, months[2]), scratch)
    got = {(r.from_month % 100, r.to_month % 100): r for r in summaries.travellers_any_period(spark.read.parquet(scratch)).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (1, 4), (2, 2), (2, 4), (4, 4)]
    for (start, end), r in got.items():
        rows = [x for m in months for x in months[m] if start <= m <= end]
        ages = sorted(x["age"] for x in rows if x.get("age") is not None)
        distinct = len({x["admnum"] for x in rows})
        assert (r.arrivals, r.with_age) == (len(rows), len(ages)) and abs(r.distinct_admissions - distinct) <= 0.05 * distinct
        for share, age in ((0.5, r.median_age), (0.9, r.p90_age)):
            near = ages[max(0, int((share - 0.01) * len(ages)) - 1):int((share + 0.01) * len(ages)) + 2]
            assert age in near if ages else age is None


def test_stays_that_go_on_count_as_long_as_seen(spark):
    books = Codebooks.from_code_lookup(fx.code_lookup(spark))
    stay = lambda start, end, visa=1: {"arrival_date": DAY + datetime.timedelta(start), "departure_date": None if end is None else DAY + datetime.timedelta(end), "visa_category": visa}
    rows = [stay(0, 2), stay(0, 2), stay(1, 5), stay(6, None), stay(0, None), stay(5, 3), stay(0, 10, None)]
    got = {(r.visa_category, r.stay_days): (r.departed, r.at_risk, round(r.remaining_pct, 9)) for r in estimates.stay_survival(_wide(spark, rows), books).collect()}
    assert got == {("Business", 2): (2, 5, 60.0), ("Business", 4): (1, 3, 40.0), (None, 10): (1, 1, 0.0)}


def test_shared_out_records_meet_known_totals(spark):
    rng = random.Random(2)
    rows = [{"gender": rng.choice("MFFX") if rng.random() < 0.8 else None, "visa_category": rng.choice((1, 2, 2, None)), "age": rng.choice((5.0, 25.0, 29.0, None))} for _ in range(900)]
    got = estimates.gender_estimate(_wide(spark, rows)).collect()
    assert len(got) == 3 * 2 * 2 and abs(sum(r.estimated for r in got) - 900) < 0.01
    for name in ("gender", "visa_category"):
        known = [r[name] for r in rows if r[name] is not None]
        for value in set(known):
            assert abs(sum(r.estimated for r in got if r[name] == value) - 900 * known.count(value) / len(known)) < 0.01
    assert estimates.gender_estimate(_wide(spark, [])).count() == 0


def test_margins_of_error_cover_the_truth(spark):
    rng = np.random.default_rng(8)
    rows = [{"origin_country": f"C{i}", "age": float(age), "gender": "F" if rng.random() < 0.3 else "M", "visa_category": 1} for i in range(150) for age in rng.integers(20, 61, 200)]
    frame = _wide(spark, [*rows, {"origin_country": "ONE", "age": 3.0}])
    got = estimates.origin_margins(frame).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, estimates.origin_margins(frame.repartition(7)).collect()))
    assert all(r.origin_country != "ONE" for r in got) and len(got) == 450
    for measure, truth in (("average_age", 40.0), ("pct_female", 30.0), ("pct_business", 100.0)):
        covered = [r.lower <= truth <= r.upper for r in got if r.measure == measure]
        assert sum(covered) / len(covered) > 0.88


def test_missing_states_are_learned_from_the_port(spark):
    books = Codebooks.from_code_lookup(fx.code_lookup(spark))
    row = lambda i, state, country=101.0, port="P1": {"cicid": float(i), "i94addr": state, "i94res": country, "i94port": port}
    rows = [row(i, "AA") for i in range(1, 10)] + [row(i, "BB", 102.0) for i in range(11, 20)] + [row(i, "AA") for i in range(21, 30)]
    rows += [row(10, "CC"), row(20, None), row(31, "aa", 102.0), row(32, None, 999.0), row(33, None, None), row(34, "AA", port="P9")]
    got = {int(r.cicid): (r.state_code, r.estimated_state) for r in estimates.missing_state_estimate(fx.arrival_records_full(spark, rows), books).collect()}
    assert (got[10], got[20], got[31], got[32]) == (("CC", "AA"), (None, "AA"), (None, "BB"), (None, "AA"))
    assert not {33, 34} & set(got) and len(got) == len(rows) - 2


def test_hub_scores_solve_the_equation(spark):
    rng = random.Random(4)
    flows = [(f"o{rng.randrange(6)}", f"p{rng.randrange(5)}", f"p{rng.randrange(4)}", rng.randrange(1, 90)) for _ in range(60)]
    frame = spark.createDataFrame(flows, "origin_country string, city_code string, state_code string, arrivals long")
    got = {(r.kind, r.node): r.score for r in estimates.flow_hubs(frame).collect()}
    nodes = sorted(got)
    links = np.zeros((len(nodes), len(nodes)))
    for origin, port, state, n in flows:
        links[nodes.index(("port", port)), nodes.index(("origin", origin))] += n
        links[nodes.index(("state", state)), nodes.index(("port", port))] += n
    links[:, [i for i, (kind, _) in enumerate(nodes) if kind == "state"]] = 1
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * links / links.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    assert np.allclose([got[x] for x in nodes], exact)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_all_similar_names_are_found(spark, least):
    rng = random.Random(6)
    names = sorted({"".join(rng.choice("ab é") for _ in range(rng.randrange(1, 9))).strip() or "a" for _ in range(250)})
    pieces = {x: {f"  {x} "[i:i + 3] for i in range(len(x) + 1)} for x in names}
    likeness = lambda a, b: len(pieces[a] & pieces[b]) / len(pieces[a] | pieces[b])
    want = {(a, b): likeness(a, b) for a in names for b in names if a < b and likeness(a, b) >= least}
    got = similar_names(spark.createDataFrame([(x,) for x in names], "name string"), least).collect()
    assert {(r.name_a, r.name_b): r.similarity for r in got} == want and len(got) == len(want)


def test_names_of_a_frequent_piece_are_compared_in_several_tasks(spark, monkeypatch):
    names = spark.createDataFrame([(f"{x}{y}ville sur mer",) for x in "abcdefgh" for y in "klmnop"], "name string")
    whole = sorted(similar_names(names).collect())
    monkeypatch.setattr(similar, "TOGETHER", 5)
    monkeypatch.setattr(similar, "PAIRS_PER_TASK", 100)
    parts = similar_names(names).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r[:3] for r in parts) == whole and len(whole) == 48 * 47 // 2
    assert len({r.task for r in parts}) > 5


def test_similar_names_carry_their_sources(spark):
    one, two = (spark.createDataFrame([(x,) for x in names], "town string") for names in (["New  York ", "", None, "Boston"], ["new york", "New Yorks", "Bostons"]))
    got = {(r.name_a, r.name_b): (r.sources_a, r.sources_b) for r in similar_names_of_sources({"port": one, "city": two}).collect()}
    assert got == {("new york", "new yorks"): ("city,port", "city"), ("boston", "bostons"): ("port", "city")}


def test_text_delivery_keeps_line_breaks_in_quotes(spark, scratch):
    with open(f"{scratch}/a.csv", "w", newline="") as out:
        out.write('name,note\n"Two\nlines","say ""hi"""\nplain,\n')
    assert sorted(map(tuple, read_text_table(spark, scratch).collect()), key=str) == [("Two\nlines", 'say "hi"'), ("plain", None)]


def test_sample_draws_partitions_apart(spark, scratch):
    spark.range(6000).withColumn("month", F.col("id") % 12).coalesce(1).write.partitionBy("month").parquet(f"{scratch}/t")
    drawn = sample_records(spark.read.parquet(f"{scratch}/t"), 0.2).select((F.col("id") / 12).cast("int").alias("place")).collect()
    # Each place occurs in twelve partitions; if these were drawn alike, a fifth of the 500 places would occur.
    assert abs(len(drawn) - 1200) < 130 and len({r.place for r in drawn}) > 400
