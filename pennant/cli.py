"""Run pennant jobs from the command line or spark-submit.

    python -m pennant list
    python -m pennant run lookup_player /data/leaders --set name=vale --show 20
    spark-submit --py-files pennant.zip pennant/__main__.py \
        run top_hr hdfs:///data/leaders --out hdfs:///reports/top_hr

``run`` reads the stored tables of the folder, runs the named job and either
writes the result (Parquet, or CSV with ``--format csv``) or shows its first
rows.
"""

from __future__ import annotations

import argparse
import inspect

from pennant import jobs
from pennant.plans.storage import CleaningCounts
from pennant.session import get_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def job_parameters(job, settings: list[str]) -> dict:
    """``NAME=VALUE`` settings as keyword arguments, each of the type of its default."""
    known, found = inspect.signature(job).parameters, {}
    settable = [name for name in list(known)[2:] if name != "counts"]
    for name, _, value in (s.partition("=") for s in settings):
        if name not in settable:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it takes {settable or 'none'}")
        default = known[name].default
        found[name] = int(value) if isinstance(default, int) else value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pennant", description="Season stat-leader jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs with their descriptions")
    run = sub.add_parser("run", help="run one job over a folder of stored tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder", help="folder holding <table>.parquet for each stored table")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="a parameter of the job, such as year=2004, name=vale or root=hdfs:///tables/leaders")
    run.add_argument("--out", help="write the result to this new folder instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0

    spark = get_session(app_name=f"pennant-{args.job}")
    job = getattr(jobs, args.job)
    parameters = job_parameters(job, args.set)
    counts = CleaningCounts(args.job) if "counts" in inspect.signature(job).parameters else None
    if counts:
        parameters["counts"] = counts
    result = job(spark, args.folder, **parameters)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if counts:
        print("{table_name}: {rows_before} rows before cleaning, {rows_after} after, {rows_removed} removed"
              .format(**counts.report()))
    return 0
