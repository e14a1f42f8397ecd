"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from portolan.plans import jobs
from portolan.plans.reference_sql import reference_sql
from portolan.streaming import jobs as stream_jobs
from tests.conftest import data_dir
from tests.rowcompare import diff, duckdb_rows

RENAMED = {"codebook_entries": jobs.codebook_entries_job}


def _job(name):
    if name in RENAMED:
        return RENAMED[name]
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


CASES = [(folder, name) for folder in ("sf0.001", "odd")
         for name in sorted(reference_sql())]


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_matches_reference_sql(spark, folder, name):
    source = f"{data_dir()}/{folder}"
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    result = _job(name)(spark, source)
    columns, expected = duckdb_rows(source, reference_sql()[name])
    assert result.columns == columns
    problem = diff([tuple(r) for r in result.collect()], expected)
    assert problem is None, problem
