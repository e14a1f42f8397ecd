"""The command line lists jobs and builds, refreshes and checks a warehouse."""

from __future__ import annotations

import contextlib
import io

from portolan.__main__ import main


def _run(argv) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(argv)
    return out.getvalue()


def test_list_names_every_job():
    names = _run(["list"]).split()
    assert {"arrivals_fact", "quality_report", "stream_upsert_restated",
            "codebook_entries"} <= set(names)


def test_build_refresh_check(spark, small_dir, scratch):
    built = _run(["build", "--source", small_dir, "--warehouse", scratch])
    assert "arrivals" in built and "fact" in built
    refreshed = _run(["refresh", "--source", small_dir, "--warehouse", scratch, "--year", "2016",
                      "--months", "6", "7"])
    assert refreshed == built
    assert "zero_totals" in _run(["check", "--warehouse", scratch])
