"""Run one job from the command line and write its result.

    python -m quarry <job> <data_folder> [<output_folder>] [--format parquet|csv|show]

``<job>`` is a job name such as ``category_performance`` (any ``<name>_job``
function of ``quarry.plans`` or ``quarry.streaming.jobs``); ``python -m quarry
--list`` prints them.  Without an output folder the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = (
    "quarry.plans.retail",
    "quarry.plans.planning",
    "quarry.plans.marketplace",
    "quarry.plans.cleaning",
    "quarry.plans.profiling",
    "quarry.plans.quality",
    "quarry.plans.warehouse",
    "quarry.plans.transactions",
    "quarry.plans.adhoc",
    "quarry.plans.dashboard",
    "quarry.plans.learning",
    "quarry.streaming.jobs",
)


def available_jobs() -> dict:
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == name:
                jobs[attr[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            same_name = getattr(sys.modules[fn.__module__], name, None)
            doc = (inspect.getdoc(fn) or inspect.getdoc(same_name) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_folder:
        parser.error(f"unknown job or missing data folder: {args.job}")
    from quarry.session import build_session, release_materialized

    spark = build_session(app_name=f"quarry-{args.job}")
    result = jobs[args.job](spark, args.data_folder)
    if args.output_folder and args.format != "show":
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output_folder)
        else:
            writer.parquet(args.output_folder)
    else:
        result.show(20, truncate=False)
    release_materialized(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
