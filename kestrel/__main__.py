"""Command line: list the jobs, or run one over a folder of tables.

    python -m kestrel list
    python -m kestrel run summer_state_ranking /data/tables --show 20
    python -m kestrel run top_words /data/tables --out /data/results/top_words
    python -m kestrel run cold_reading_count /data/tables --explain

``run`` starts a local session unless a master is configured for it (for
example by ``spark-submit``), shows the first rows or writes the result as
Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

JOB_MODULES = (
    "kestrel.plans.weather", "kestrel.plans.climate", "kestrel.plans.warehouse", "kestrel.plans.verses", "kestrel.plans.songs",
    "kestrel.plans.reports", "kestrel.plans.typed_lines", "kestrel.plans.images",
    "kestrel.streaming.words", "kestrel.streaming.sensors",
    "kestrel.streaming.event_time",
)


def discover_jobs() -> dict[str, Callable]:
    """Every ``<name>_job(spark, folder)`` function of the job modules, by name."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == module_name:
                jobs[attr[:-len("_job")]] = fn
    return jobs


def _summary(name: str, fn: Callable) -> str:
    module = sys.modules[fn.__module__]
    core = getattr(module, name, None)
    doc = (inspect.getdoc(core) if callable(core) else None) or inspect.getdoc(fn) or ""
    return " ".join(doc.split("\n\n")[0].split())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kestrel", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of <table>.parquet files")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    run.add_argument("--cpus", default="*", help="local cores when no master is configured")
    run.add_argument("--explain", action="store_true", help="print the physical plan instead of the rows")
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:34s} {_summary(name, jobs[name])}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m kestrel list'")

    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    from kestrel.session import local_session

    if SparkConf().contains("spark.master"):
        spark = SparkSession.builder.appName(f"kestrel-{args.job}").getOrCreate()
    else:
        spark = local_session("kestrel", cpus=args.cpus)
    result = jobs[args.job](spark, args.folder)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
