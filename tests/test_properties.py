"""Properties: results ignore input partitioning; additive counts add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from portolan.plans import analytics
from portolan.plans.airports import airports_table
from portolan.plans.arrivals import arrivals_table
from portolan.plans.demographics import demographics_table
from portolan.plans.fact import arrivals_fact
from portolan.plans.warehouse import RawInputs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _build(raw, books):
    valid = arrivals_table(raw.arrival_records, books)
    demo = demographics_table(raw.city_demographics, books)
    fact = arrivals_fact(valid, demo, airports_table(raw.airport_listing))
    return [valid, demo, fact, analytics.top_ports_per_state(valid),
            analytics.busiest_month_per_state(valid)]


def test_results_ignore_input_partitioning(spark, small_dir):
    raw = RawInputs.from_folder(spark, small_dir)
    books = raw.codebooks()
    spread = RawInputs(raw.arrival_records.repartition(7), raw.city_demographics.repartition(5),
                       raw.airport_listing.repartition(3), raw.code_lookup.repartition(4))
    for one, other in zip(_build(raw, books), _build(spread, books)):
        assert _rows(one) == _rows(other)


def test_flows_add_up_to_arrivals(spark, small_dir):
    raw = RawInputs.from_folder(spark, small_dir)
    valid = arrivals_table(raw.arrival_records, raw.codebooks())
    total = analytics.arrival_flows(valid).agg(F.sum("arrivals")).first()[0]
    assert total == valid.count()
