"""Run one job from the command line.

    python -m cohortspark JOB TABLES_DIR [--start DATE] [--end DATE] [--location ID] [--show N]
    python -m cohortspark --list

The job's result is computed in full; with ``--show`` its first rows are
printed. Jobs that produce tables write them under the session's output
folder (``spark.cohortspark.output.dir`` or ``spark.checkpoint.dir``), which
``spark-submit --conf`` can set.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cohortspark.config import Period
from cohortspark.plans import jobs
from cohortspark.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every runnable batch and streaming job, by name."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def run_parameters(job, start: str | None, end: str | None, location: int | None) -> dict:
    """The job's period and facility, with its own values for what is not given."""
    given = [start, end, location]
    if all(value is None for value in given):
        return {}
    parameter = inspect.signature(job).parameters.get("period")
    if parameter is None:
        raise ValueError("this job takes no period or facility")
    usual = parameter.default
    standard = [usual.start, usual.end, usual.location]
    return {"period": Period.of(*[s if g is None else g for g, s in zip(given, standard)])}


def main() -> None:
    """Parse the command line and run one job."""
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m cohortspark", description="Run one cohortspark job.")
    parser.add_argument("job", nargs="?", choices=sorted(catalogue), metavar="JOB")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("--start", help="first day of the report, YYYY-MM-DD")
    parser.add_argument("--end", help="report end, YYYY-MM-DD[ HH:MM:SS]")
    parser.add_argument("--location", type=int, help="location id of the facility")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    if args.list or not args.job:
        for name in sorted(catalogue):
            doc = (catalogue[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if not args.tables_dir:
        parser.error("TABLES_DIR is required")
    try:
        parameters = run_parameters(catalogue[args.job], args.start, args.end, args.location)
    except ValueError as err:
        parser.error(str(err))
    spark = (
        SparkSession.builder.appName(f"cohortspark {args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    result = catalogue[args.job](spark, args.tables_dir, **parameters)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()


if __name__ == "__main__":
    main()
