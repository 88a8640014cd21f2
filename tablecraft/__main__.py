"""Run one job over a folder of Parquet tables and write its result.

    python -m tablecraft broadcast.commercial_share_by_channel <tables> <output> [--format parquet]
    python -m tablecraft --list

A job is any ``plans`` function taking ``(spark, folder)``.  The session
comes from ``spark-submit`` or the local defaults; settings such as
``spark.checkpoint.dir`` are read from it.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tablecraft.plans as plans


def table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``plans`` function whose first two parameters are ``spark`` and ``base``."""
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
                jobs[f"{info.name}.{name}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablecraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="module.function, for example drives.drive_failure_rate")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="new folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (parquet, orc, json, csv)")
    parser.add_argument("--mode", default="error", choices=["error", "append", "overwrite"],
                        help="what to do if the output folder exists")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = table_jobs()
    if args.list:
        for name in sorted(jobs):
            print(name)
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tablecraft {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    result.write.mode(args.mode).format(args.format).option("header", True).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
