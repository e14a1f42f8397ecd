"""Answers that allow for what the records leave out: stays still going on, missing values, small groups."""

from __future__ import annotations

import sys
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.plans.analytics import age_band, with_visa_label
from portolan.sources.codebooks import PORTS, STATES, Codebooks

# Tasks carry the functions of this module with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How often the bootstrap draws each group anew, and the part of the means that the bounds enclose.
DRAWS, ENCLOSED = 2000, 0.95

# How many arrivals of its port speak for a state against those of the same port and country.
PRIOR_ARRIVALS = 20


def stay_survival(wide: DataFrame, books: Codebooks) -> DataFrame:
    """Share of travellers per visa category still in the country after each length of stay.

    Travellers who have not left count for as long as they were seen (the
    Kaplan-Meier estimate). Stays that end before they start are left out.
    """
    stays = wide.filter(F.col("departure_date").isNull() | (F.col("departure_date") >= F.col("arrival_date")))
    last_day = stays.select(F.max(F.greatest("arrival_date", "departure_date"))).scalar()
    days = F.date_diff(F.coalesce("departure_date", last_day), "arrival_date")
    lengths = with_visa_label(stays, books).groupBy("visa_category", days.alias("stay_days")).agg(
        F.count("departure_date").alias("departed"), F.count(F.lit(1)).alias("travellers"))
    by_length = Window.partitionBy("visa_category").orderBy("stay_days")
    at_risk = F.sum("travellers").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = lengths.withColumn("at_risk", at_risk).filter(F.col("departed") > 0)
    stayed = F.product(1 - F.col("departed") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return left.select("visa_category", "stay_days", "departed", "at_risk", (100 * stayed).alias("remaining_pct"))


def _fit_margins(cells: pa.Table) -> pa.Table:
    """Scale the recorded cells until each value's estimates add up to its known total."""
    rows = cells.to_pylist()
    names = ("gender", "visa_category", "age_band")
    everyone = sum(r["recorded"] for r in rows)
    values = [sorted({r[n] for r in rows if r[n] is not None}) for n in names]
    recorded = np.zeros([len(v) for v in values])
    totals = [np.zeros(len(v)) for v in values]
    for r in rows:
        at = [v.index(r[n]) if r[n] is not None else None for n, v in zip(names, values)]
        for total, i in zip(totals, at):
            if i is not None:
                total[i] += r["recorded"]
        if None not in at:
            recorded[tuple(at)] += r["recorded"]
    estimated, off = recorded + 0.5, 1.0
    while off > 1e-9 and estimated.size:
        off = 0.0
        for axis, total in enumerate(totals):
            others = tuple(i for i in range(3) if i != axis)
            factor = total * everyone / total.sum() / estimated.sum(axis=others)
            off = max(off, abs(factor - 1).max())
            estimated = estimated * np.expand_dims(factor, others)
    places = list(np.ndindex(recorded.shape))
    return pa.table({
        **{n: pa.array([v[p[i]] for p in places], cells.schema.field(n).type) for i, (n, v) in enumerate(zip(names, values))},
        "recorded": pa.array([int(recorded[p]) for p in places], pa.int64()), "estimated": pa.array([float(estimated[p]) for p in places], pa.float64())})


def gender_estimate(wide: DataFrame) -> DataFrame:
    """Travellers per gender, visa category and age band, with incomplete records shared out.

    The known totals of single values hold in the estimates (iterative proportional
    fitting). Only the counts per combination of codes come together in one task.
    """
    cells = wide.groupBy("gender", "visa_category", age_band()).agg(F.count(F.lit(1)).alias("recorded"))
    return cells.withColumn("table", F.lit("all")).groupBy("table").applyInArrow(_fit_margins, "gender string, visa_category int, age_band int, recorded long, estimated double")


def _bounds(key: tuple, counts: pa.Table) -> pa.Table:
    """The mean of a group and the bounds of its means when it is drawn anew with replacement."""
    origin, measure = (x.as_py() for x in key)
    counts = counts.sort_by("value")
    values, times = (counts[c].to_numpy() for c in ("value", "times"))
    n = int(times.sum())
    draws = np.random.default_rng(crc32(f"{origin}:{measure}".encode())).multinomial(n, times / n, DRAWS) @ values / n
    lower, upper = np.quantile(draws, [(1 - ENCLOSED) / 2, (1 + ENCLOSED) / 2])
    row = {"origin_country": origin, "measure": measure, "n": n, "estimate": float(times @ values / n), "lower": float(lower), "upper": float(upper)}
    return pa.Table.from_pylist([row] if n > 1 else [], pa.schema([("origin_country", pa.string()), ("measure", pa.string()), ("n", pa.int64()), *((x, pa.float64()) for x in ("estimate", "lower", "upper"))]))


def origin_margins(wide: DataFrame) -> DataFrame:
    """Average age and shares of women and business travellers per country, with margins of error.

    Rows are first counted per value. Drawing these counts anew is the same as drawing
    the rows, and takes no longer for a large country than for a small one.
    """
    one_of = lambda name, yes, no: F.when(F.col(name) == yes, 100.0).when(no, 0.0)
    measures = {"average_age": F.col("age"), "pct_female": one_of("gender", "F", F.col("gender") == "M"), "pct_business": one_of("visa_category", 1, F.lit(True))}
    values = wide.select("origin_country", F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), x.alias("value")) for name, x in measures.items()])))
    counts = values.filter(F.col("value").isNotNull()).groupBy("origin_country", "measure", "value").agg(F.count(F.lit(1)).alias("times"))
    return counts.groupBy("origin_country", "measure").applyInArrow(_bounds, "origin_country string, measure string, n long, estimate double, lower double, upper double")


def missing_state_estimate(records: DataFrame, books: Codebooks) -> DataFrame:
    """A likely destination state for every record with a listed port and a country.

    The state most frequent among travellers of the same port and country, to whom the
    port's other travellers are added with a fixed weight, so that small groups follow
    their port. Records whose id is divisible by 10 teach nothing and can test the result.
    """
    states = books.section(STATES).select(F.col("code").alias("state_code"))
    ports = books.section(PORTS).select(F.col("code").alias("i94port"))
    rows = (records.filter(F.col("i94res").isNotNull()).select("cicid", "i94port", "i94res", "i94addr").join(ports, "i94port", "left_semi")
            .join(states, F.col("i94addr") == F.col("state_code"), "left"))
    counts = rows.filter(F.col("state_code").isNotNull() & ~(F.col("cicid") % 10).eqNullSafe(F.lit(0.0))).groupBy("i94port", "i94res", "state_code").agg(F.count(F.lit(1)).alias("n"))
    of_port = counts.groupBy("i94port", "state_code").agg(F.sum("n").alias("port_n"))
    best = lambda weight, name: F.max(F.struct(weight, "state_code"))["state_code"].alias(name)
    totals = of_port.groupBy("i94port").agg(F.sum("port_n").alias("port_total"), best(F.col("port_n"), "port_state"), F.max("port_n").alias("most"))
    weight = F.col("n") + PRIOR_ARRIVALS * F.col("port_n") / F.col("port_total")
    # A state that no traveller of the group went to can only win if it is the port's first.
    groups = counts.join(of_port, ["i94port", "state_code"]).join(totals, "i94port").groupBy("i94port", "i94res").agg(
        best(weight, "group_state"), F.max(weight).alias("weight"), F.max(PRIOR_ARRIVALS * F.col("most") / F.col("port_total")).alias("port_weight"))
    groups = groups.select("i94port", "i94res", F.when(F.col("weight") >= F.col("port_weight"), F.col("group_state")).alias("group_state"))
    anywhere = of_port.groupBy("state_code").agg(F.sum("port_n").alias("n")).select(F.max(F.struct("n", "state_code"))["state_code"]).scalar()
    likely = F.coalesce("group_state", "port_state", anywhere, states.select(F.min("state_code")).scalar())
    return (rows.join(groups, ["i94port", "i94res"], "left").join(totals.select("i94port", "port_state"), "i94port", "left")
            .select("cicid", "i94port", "state_code", likely.alias("estimated_state")))


def flow_hubs(flows: DataFrame, passed_on: float = 0.85) -> DataFrame:
    """Scores of origins, ports and states by how much travel converges on them, each origin having one voice.

    ``flows`` counts ``arrivals`` per ``origin_country``, ``city_code`` and ``state_code``.
    A node passes ``passed_on`` of its score along its links, states evenly to all
    nodes. So every node has the same base, ports add what origins pass on, and
    states what ports pass on: two steps over counted links solve the equation exactly.
    """
    def nodes(kind: str, name: str) -> DataFrame:
        return flows.groupBy(F.col(name).alias("node")).agg(F.sum("arrivals").alias("arrivals")).select(F.lit(kind).alias("kind"), "node", "arrivals")

    def received(source: str, target: str, scores: DataFrame) -> DataFrame:
        sources = scores.select(F.col("node").alias(source), F.col("score").alias("given"), F.col("arrivals").alias("whole"))
        share = passed_on * F.sum(F.col("given") * F.col("n") / F.col("whole"))
        return flows.groupBy(source, target).agg(F.sum("arrivals").alias("n")).join(sources, source).groupBy(F.col(target).alias("node")).agg((1 + share).alias("score"))

    origins = nodes("origin", "origin_country").withColumn("score", F.lit(1.0))
    ports = nodes("port", "city_code").join(received("origin_country", "city_code", origins), "node")
    states = nodes("state", "state_code").join(received("city_code", "state_code", ports), "node")
    scored = origins.unionByName(ports).unionByName(states)
    return scored.select("kind", "node", (F.col("score") / scored.select(F.sum("score")).scalar()).alias("score"), "arrivals")


