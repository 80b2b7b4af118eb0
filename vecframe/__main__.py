"""Command-line runner for the named jobs.

    python -m vecframe list
    python -m vecframe run JOB TABLES_FOLDER [--out PATH] [--show N]

``run`` starts (or joins) a Spark session with the settings of the environment
(``spark-submit`` or ``spark-defaults.conf``), runs the job on the Parquet tables in
``TABLES_FOLDER`` and either writes the result as Parquet to ``PATH`` (a new folder) or
prints its first ``N`` rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from vecframe import plans

JOB_PARAMETERS = ["spark", "base_dir"]


def discover_jobs() -> dict[str, Callable]:
    """Every public function of ``vecframe.plans.*`` taking ``(spark, base_dir)``."""
    jobs: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == JOB_PARAMETERS:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vecframe", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m vecframe list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"vecframe {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
