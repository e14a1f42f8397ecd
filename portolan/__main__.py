"""Command line: build the warehouse, or run one job and show or store its result.

    python -m portolan build --source DIR --warehouse DIR
    python -m portolan refresh --source DIR --warehouse DIR --year 2016 --months 6 7
    python -m portolan check --warehouse DIR
    python -m portolan run JOB --source DIR [--show N | --out DIR]
    python -m portolan list
"""

from __future__ import annotations

import argparse

from portolan.plans import jobs
from portolan.plans.warehouse import (
    RawInputs,
    build_warehouse,
    check_warehouse,
    refresh_warehouse_months,
)
from portolan.session import build_session
from portolan.sources.tables import write_parquet
from portolan.streaming import jobs as stream_jobs


def _jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if (not name.startswith("_") and callable(fn) and fn.__module__ == module.__name__
                    and name != "arrivals_source"):
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="portolan")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build and store the four warehouse tables")
    build.add_argument("--source", required=True)
    build.add_argument("--warehouse", required=True)
    refresh = sub.add_parser("refresh", help="replace given months of arrivals and fact")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--year", type=int, required=True)
    refresh.add_argument("--months", type=int, nargs="+", required=True)
    check = sub.add_parser("check", help="quality report of the stored fact")
    check.add_argument("--warehouse", required=True)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True)
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="store the result as Parquet here instead of showing it")
    sub.add_parser("list", help="list the jobs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(_jobs()):
            print(name)
        return
    spark = build_session(args.master)
    if args.command == "build":
        build_warehouse(spark, RawInputs.from_folder(spark, args.source), args.warehouse).show()
    elif args.command == "refresh":
        refresh_warehouse_months(spark, RawInputs.from_folder(spark, args.source),
                                 args.warehouse, args.year, args.months).show()
    elif args.command == "check":
        report = check_warehouse(spark, args.warehouse)
        report.show()
        if report.filter("NOT passed").limit(1).count():
            raise SystemExit(1)
    else:
        result = _jobs()[args.job](spark, args.source)
        if args.out:
            write_parquet(result, args.out)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
