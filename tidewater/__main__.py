"""Run one job from the command line.

    python -m tidewater --list
    python -m tidewater funnel_by_product /data/tables --show 20
    python -m tidewater price_tiers /data/tables --out /data/reports/price_tiers

A job reads the tables ``<tables_dir>/<table>.parquet``. With ``--out`` the result is
written as Parquet to a new folder (an existing path is an error); otherwise rows are
printed.
"""

from __future__ import annotations

import argparse
import sys

from tidewater.plans import classify, customers, dashboard, experiment, listings, price_studies, shop
from tidewater.session import build_session
from tidewater.streaming import events

MODULES = (shop, customers, listings, dashboard, price_studies, experiment, classify, events)


def available_jobs() -> dict:
    """Every ``<name>_job`` function of the job modules, keyed by name."""
    jobs = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]", help="Spark master when no session exists")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
