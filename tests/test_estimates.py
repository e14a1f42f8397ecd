"""Approximate answers stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from portolan.plans import analytics, jobs
from portolan.plans.arrivals import arrivals_table, arrivals_wide
from portolan.plans.warehouse import RawInputs


def test_distinct_admissions_within_five_percent(spark, mid_dir):
    raw = RawInputs.from_folder(spark, mid_dir)
    wide = arrivals_wide(raw.arrival_records, raw.codebooks())
    exact = {(r.year, r.month): r.n for r in
             wide.groupBy("year", "month").agg(F.count_distinct("admnum").alias("n")).collect()}
    for r in analytics.approx_distinct_admissions(wide).collect():
        assert abs(r.distinct_admissions - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]
    # Repeating every row leaves the estimate unchanged.
    doubled = analytics.approx_distinct_admissions(wide.unionByName(wide))
    assert {(r.year, r.month): r.distinct_admissions for r in doubled.collect()} == {
        (r.year, r.month): r.distinct_admissions
        for r in analytics.approx_distinct_admissions(wide).collect()}


def test_age_quantiles_rank_bounds(spark, mid_dir):
    raw = RawInputs.from_folder(spark, mid_dir)
    wide = arrivals_wide(raw.arrival_records, raw.codebooks())
    ages = {}
    for r in wide.filter(F.col("age").isNotNull()).select("origin_country", "age").collect():
        ages.setdefault(r.origin_country, []).append(r.age)
    for r in analytics.approx_age_quantiles(wide).collect():
        values = sorted(ages[r.origin_country])
        n = len(values)
        assert r.with_age == n
        slack = max(1.0, 0.01 * n)
        for q, got in ((0.5, r.median_age), (0.9, r.p90_age)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be an observed age"
            assert min(abs(k - q * n) for k in range(ranks[0] - 1, ranks[-1] + 1)) <= slack


def test_heavy_ports_exact_set(spark, mid_dir):
    arrivals = jobs._arrivals(spark, mid_dir)
    n = arrivals.count()
    counts = {r.city_code: r.arrivals for r in arrivals.groupBy("city_code")
              .agg(F.count(F.lit(1)).alias("arrivals")).collect()}
    got = {r.city_code: r.estimated_arrivals
           for r in analytics.approx_heavy_ports(arrivals).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(k - counts[c]) <= 0.001 * n for c, k in got.items())


def test_sample_bounds_and_seed(spark, mid_dir):
    raw = RawInputs.from_folder(spark, mid_dir)
    arrivals = arrivals_table(raw.arrival_records, raw.codebooks())
    sizes = {(r.year, r.month): r.n for r in
             arrivals.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = arrivals_table(analytics.sample_records(raw.arrival_records, 0.01, seed=5), raw.codebooks())
    got = {(r.year, r.month): r.n for r in
           sample.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    for key, m in sizes.items():
        assert abs(got.get(key, 0) - 0.01 * m) <= 4 * math.sqrt(0.0099 * m) + 1
    assert sample.exceptAll(arrivals).count() == 0
    before = sorted(map(tuple, sample.collect()), key=repr)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        raw = RawInputs.from_folder(spark, mid_dir)
        again = arrivals_table(analytics.sample_records(raw.arrival_records, 0.01, seed=5), raw.codebooks())
        assert sorted(map(tuple, again.collect()), key=repr) == before
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
