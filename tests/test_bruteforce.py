"""Jobs without reference SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from portolan import schemas
from portolan.plans import jobs


def _raw_rows(source_dir):
    table = pq.read_table(f"{source_dir}/arrival_records.parquet").to_pylist()
    return [tuple(r[c] for c in schemas.ARRIVAL_COLUMNS) for r in table]


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _normalise(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, str) and value.strip(" \t\n\r\f\v") == "":
        return None
    return value


def test_landing_equals_python_normalisation(spark, small_dir):
    expected = sorted((tuple(_normalise(v) for v in r) for r in _raw_rows(small_dir)), key=_key)
    got = sorted((tuple(r) for r in jobs.arrivals_landing(spark, small_dir).collect()), key=_key)
    assert got == expected


def test_upsert_keeps_a_latest_row_per_id(spark, small_dir):
    rows = _raw_rows(small_dir)
    cicid, filed = schemas.ARRIVAL_COLUMNS.index("cicid"), schemas.ARRIVAL_COLUMNS.index("dtadfile")
    latest = {}
    for r in rows:
        if r[cicid] is None:
            continue
        best = latest.get(r[cicid])
        if best is None or (r[filed] or "") > (best[filed] or ""):
            latest[r[cicid]] = r
    candidates = {}
    for r in rows:
        if r[cicid] is not None and (r[filed] or "") == (latest[r[cicid]][filed] or ""):
            candidates.setdefault(r[cicid], set()).add(_key(r))
    got = [tuple(r) for r in jobs.arrivals_upsert_restated(spark, small_dir).collect()]
    assert len(got) == len(latest)
    for r in got:
        assert _key(r) in candidates[r[cicid]]
