"""Operators on random small inputs, checked against plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan import schemas
from portolan.operators.ranking import first_per_group, top_k_per_group
from portolan.plans.landing import latest_versions

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up record versions: small id and filing-day ranges force repeats and ties.
versions = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)),
                              st.one_of(st.none(), st.sampled_from(["20160101", "20160215",
                                                                     "20160301"])),
                              st.sampled_from(["AA", "BB", None])),
                    min_size=1, max_size=25)


@SLOW
@given(rows=versions)
def test_latest_versions_against_python(spark, rows):
    records = spark.createDataFrame(
        [tuple({"cicid": None if c is None else float(c), "dtadfile": d, "i94addr": a}.get(n)
               for n in schemas.ARRIVAL_COLUMNS) for c, d, a in rows], schemas.ARRIVAL_RECORDS)
    got = {r.cicid: (r.dtadfile, r.i94addr) for r in latest_versions(records).collect()}
    ids = {float(c) for c, _, _ in rows if c is not None}
    assert set(got) == ids
    for cicid, (day, addr) in got.items():
        mine = [(d, a) for c, d, a in rows if c is not None and float(c) == cicid]
        best = max((d or "") for d, _ in mine)
        assert (day or "") == best and (day, addr) in mine


counts = st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.sampled_from("abcdef"),
                            st.integers(0, 5)), min_size=1, max_size=30)
COUNT_SCHEMA = T.StructType([T.StructField("g", T.StringType()), T.StructField("m", T.StringType()),
                             T.StructField("n", T.IntegerType())])


@SLOW
@given(rows=counts)
def test_rankings_against_python(spark, rows):
    unique = {}
    for g, m, n in rows:
        unique[(g, m)] = n
    df = spark.createDataFrame([(g, m, n) for (g, m), n in unique.items()], COUNT_SCHEMA)
    ranked = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("m")], 2)
    got = sorted((r.g, r.rank, r.m) for r in ranked.collect())
    expected = []
    for g in sorted({g for g, _ in unique}):
        members = sorted(((-n, m) for (gg, m), n in unique.items() if gg == g))[:2]
        expected += [(g, i + 1, m) for i, (_, m) in enumerate(members)]
    assert got == expected
    first = {r.g: (r.m, r.n) for r in
             first_per_group(df, ["g"], [-F.col("n"), F.col("m")], ["m", "n"]).collect()}
    assert first == {g: (m, unique[(g, m)]) for g, rank, m in expected if rank == 1}


def _python_number(text):
    try:
        value = float(text.strip(" "))
    except ValueError:
        return None
    return None if value != value or "i" in text.lower() else value


# Made-up numeric-looking text: digits, signs, points, exponents, spaces and letters.
number_texts = st.lists(st.text(alphabet="0123456789.+-eE nafiNA", max_size=7),
                        min_size=1, max_size=200)


@SLOW
@given(texts=number_texts)
def test_parse_number_against_python(spark, texts):
    from portolan.functions import parse_number
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.t, r.v) for r in df.select("t", parse_number("t").alias("v")).collect()]
    for text, value in got:
        expected = _python_number(text)
        if expected is None or value is None:
            assert value is None and expected is None, text
        else:
            assert value == expected, text
