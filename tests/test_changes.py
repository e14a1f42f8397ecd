"""Records that are filed again, delivered again or corrected, against plain Python on small made-up rows."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from portolan import schemas
from portolan.operators.digests import compare_digests, multiset_digests
from portolan.plans import current_fact, history
from portolan.plans.airports import airports_table
from portolan.plans.arrivals import arrivals_table
from portolan.plans.deliveries import delivery_differences, refresh_changed_months
from portolan.plans.demographics import demographics_table
from portolan.plans.fact import arrivals_fact
from portolan.plans.warehouse import Warehouse
from portolan.sources.codebooks import Codebooks
from portolan.sources.tables import read_parquet
from tests import fixtures as fx


def _rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def _files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


@pytest.fixture(scope="module")
def books(spark):
    return Codebooks.from_code_lookup(fx.code_lookup(spark))


@pytest.fixture(scope="module")
def versions():
    """Records in up to four versions, some repeated, tied on a filing day or without one."""
    rng, rows = random.Random(5), []
    for i in range(60):
        for _ in range(rng.choice((1, 1, 2, 3, 4))):
            row = {"cicid": float(i), "i94yr": 2016.0, "i94mon": float(rng.choice((1, 2, 3))), "i94res": rng.choice((101.0, 102.0, None)),
                   "i94addr": rng.choice(("AA", "BB", "ZZ", None)), "i94port": "P1", "dtadfile": rng.choice((None, "20160110", "20160111", "20160205", "20160401"))}
            rows += [row] * rng.choice((1, 1, 2))
    return rows


def _latest(rows):
    """Of each id, the different rows with the latest filing day."""
    by_id = defaultdict(list)
    for row in rows:
        if row not in by_id[row["cicid"]]:
            by_id[row["cicid"]].append(row)
    return [r for group in by_id.values() for r in group if (r["dtadfile"] or "") == max(x["dtadfile"] or "" for x in group)]


@pytest.mark.parametrize("seed", [1, 2])
def test_fact_kept_current_equals_a_rebuild(spark, books, versions, scratch, seed):
    profiles, airports = demographics_table(fx.city_demographics(spark), books), airports_table(fx.airport_listing(spark))
    rng = random.Random(seed)
    parts = [[] for _ in range(3)]
    for row in versions:
        rng.choice(parts).append(row)
    received = []
    for turn, part in enumerate([*parts, parts[0]]):
        received += part
        current_fact.apply_batch(fx.arrival_records_full(spark, part), f"b{turn}", books, profiles, airports, scratch)
        want = arrivals_fact(arrivals_table(fx.arrival_records_full(spark, _latest(received)), books), profiles, airports)
        assert _rows(Warehouse(scratch).read_fact(spark)) == _rows(want)


def test_batch_touches_its_own_months_only_and_survives_a_failure(spark, books, scratch, monkeypatch):
    profiles, airports = demographics_table(fx.city_demographics(spark), books), airports_table(fx.airport_listing(spark))
    row = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 1.0, "i94res": 101.0, "i94addr": "AA", "i94port": "P1", "dtadfile": "20160101"}
    apply = lambda rows, name: current_fact.apply_batch(fx.arrival_records_full(spark, rows), name, books, profiles, airports, scratch)
    apply([row, {**row, "cicid": 2.0, "i94mon": 2.0}], "first")
    before = _files(f"{scratch}/fact")
    moved = {**row, "dtadfile": "20160301", "i94res": 102.0}

    def fail(*_, **__):
        raise OSError("lost")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(current_fact, "replace_partitions", fail)
        apply([moved], "second")
    apply([moved], "second")
    assert {(r.month, r.origin_country) for r in Warehouse(scratch).read_fact(spark).collect()} == {(1, "SOUTH"), (2, "NORTH")}
    untouched = {f: t for f, t in before.items() if "month=2" in f}
    assert untouched and untouched.items() <= _files(f"{scratch}/fact").items()


def test_later_batches_leave_stored_records_as_they_are(spark, books, versions, scratch):
    profiles, airports = demographics_table(fx.city_demographics(spark), books), airports_table(fx.airport_listing(spark))
    received, before = [], {}
    for turn, part in enumerate((versions[::2], versions[1::2], versions[::2])):
        received += part
        current_fact.apply_batch(fx.arrival_records_full(spark, part), f"b{turn}", books, profiles, airports, scratch)
        after = _files(f"{scratch}/records")
        assert after and before.items() <= after.items()
        before = after
        want = Counter(tuple(r.get(c) for c in schemas.ARRIVAL_COLUMNS) for r in _latest(received))
        assert _rows(current_fact.current_records(spark, scratch)) == want


def test_history_moves_whole_records_once(spark, versions):
    plan = history.record_history(fx.arrival_records_full(spark, versions))._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_history_gives_the_records_of_any_day(spark, books, versions):
    known = history.record_history(fx.arrival_records_full(spark, versions)).cache()
    months = sorted({r["dtadfile"][:6] for r in versions if r["dtadfile"]})
    for day in ("20150101", "20160110", "20160131", "20160205", "20170101"):
        want = _latest([r for r in versions if (r["dtadfile"] or "") <= day])
        assert _rows(history.as_known_on(known, day)) == Counter(tuple(r.get(c) for c in schemas.ARRIVAL_COLUMNS) for r in want)
    want = {}
    for month in months:
        for r in _latest([r for r in versions if (r["dtadfile"] or "")[:6] <= month]):
            if r["i94addr"] in ("AA", "BB") and r["i94res"]:
                key = (month, 2016, int(r["i94mon"]), r["i94addr"])
                want[key] = want.get(key, 0) + 1
    assert {tuple(r)[:4]: r.arrivals for r in history.arrivals_as_known(known, books).collect()} == want


def test_digests_tell_multisets_apart(spark):
    make = lambda rows: multiset_digests(spark.createDataFrame(rows, "k int, a string, b string, c double"), {"k": F.col("k")}, ["a", "b", "c"])
    base = [(1, "x", None, 0.0), (1, "x", None, 0.0), (2, "y", "z", None), (None, "n", None, 1.0)]
    same = [(None, "n", None, 1.0), (2, "y", "z", None), (1, "x", None, -0.0), (1, "x", None, 0.0)]
    assert not any(r.differ for r in compare_digests(make(base), make(same), ["k"]).collect())
    other = [(1, None, "x", 0.0), (1, "x", None, 0.0), (2, "y", "z", None), (2, "y", "z", None), (3, "n", None, 1.0)]
    assert {(r.k, r.first_rows, r.second_rows): r.differ for r in compare_digests(make(base), make(other), ["k"]).collect()} == {
        (1, 2, 2): True, (2, 1, 2): True, (None, 1, 0): True, (3, 0, 1): True}


def test_only_changed_months_are_written(spark, books, scratch):
    row = {"i94yr": 2016.0, "i94res": 101.0, "i94addr": "AA", "i94port": "P1"}
    first = [{**row, "cicid": float(i), "i94mon": float(i % 4 + 1)} for i in range(20)]
    assert all(r.refreshed for r in refresh_changed_months(fx.arrival_records_full(spark, first), books, scratch).collect())
    before = _files(scratch)
    # Month 2 gains a repeat, month 3 is no longer delivered, month 5 is new, and all rows come in another order.
    second = [r for r in reversed(first) if r["i94mon"] != 3] + [first[1], {**row, "cicid": 99.0, "i94mon": 5.0}]
    delivered = fx.arrival_records_full(spark, second)
    got = {r.month: (r.stored_rows, r.delivered_rows, r.refreshed) for r in refresh_changed_months(delivered, books, scratch).collect()}
    assert got == {1: (5, 5, False), 2: (5, 6, True), 3: (5, 0, True), 4: (5, 5, False), 5: (0, 1, True)}
    kept = {f: t for f, t in before.items() if "month=1/" in f or "month=4/" in f}
    assert kept and kept.items() <= _files(scratch).items()
    assert _rows(Warehouse(scratch).read_arrivals(spark)) == _rows(arrivals_table(delivered, books))
    assert _rows(read_parquet(spark, f"{scratch}/records", schemas.ARRIVAL_RECORDS)) == _rows(delivered)
    after = _files(scratch)
    assert not any(r.refreshed for r in refresh_changed_months(delivered, books, scratch).collect())
    assert _files(scratch) == after


def test_delivery_differences_name_every_record(spark):
    rows = [{"cicid": float(i), "i94mon": 1.0, "gender": "M"} for i in range(5000)]
    other = [dict(r) for r in rows if r["cicid"] != 7] + [rows[100], {"cicid": 9999.0}, {"cicid": None}]
    other[4000]["gender"] = None
    first, second = fx.arrival_records_full(spark, rows), fx.arrival_records_full(spark, other).orderBy("gender", F.desc("cicid"))
    want = {(7.0, "removed", 1, 0), (100.0, "changed", 1, 2), (4001.0, "changed", 1, 1), (9999.0, "added", 0, 1), (None, "added", 0, 1)}
    assert set(map(tuple, delivery_differences(first, second).collect())) == want
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert set(map(tuple, delivery_differences(second, first).collect())) == {(i, turned[d], b, a) for i, d, a, b in want}
    assert delivery_differences(first, first).count() == 0
