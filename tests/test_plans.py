"""Physical plans: pushdown, pruning, broadcast lookups, no Python and no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from portolan.plans import jobs
from portolan.plans.arrivals import arrivals_table
from portolan.plans.warehouse import RawInputs, Warehouse, store_arrivals
from portolan.streaming import jobs as stream_jobs


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_arrivals_is_one_scan_with_broadcast_lookups(spark, small_dir):
    raw = RawInputs.from_folder(spark, small_dir)
    text = plan_text(arrivals_table(raw.arrival_records, raw.codebooks()))
    tree = text.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in tree
    scan = text[text.index("arrival_records.parquet"):]
    assert "PushedFilters: [IsNotNull(i94addr), IsNotNull(i94res)" in scan
    read_schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert "gender" not in read_schema and "fltno" not in read_schema


def test_month_filter_prunes_stored_partitions(spark, small_dir, scratch):
    raw = RawInputs.from_folder(spark, small_dir)
    store_arrivals(arrivals_table(raw.arrival_records, raw.codebooks()), Warehouse(scratch).arrivals)
    text = plan_text(Warehouse(scratch).read_arrivals(spark).filter(F.col("month") < 2))
    assert "PartitionFilters: [isnotnull(month" in text and "(month#" in text


BATCH_JOBS = [name for name in dir(jobs) if not name.startswith("_")
              and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__]


@pytest.mark.parametrize("name", sorted(BATCH_JOBS) + ["stream_monthly_state_counts"])
def test_plan_shape(spark, small_dir, name):
    """No Python evaluation, no cartesian product, and one task only for partial aggregates."""
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = job(spark, small_dir)
    text = plan_text(df)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in text, f"{name} plans {forbidden}"
    lines = plan_text(df, "simple").splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "functions=[partial_" in lines[i + 1], f"{name}: {lines[i + 1].strip()}"
