"""Command line: run one named job over a folder of tables and show its result.

    python -m airloom air_quality_mart /data/warehouse --show 20
    python -m airloom scheduled_refresh /data/landing --root /shared/warehouse --now 2026-11-30T00:00:00
    spark-submit --py-files airloom.zip airloom/cli.py extract_load /data/warehouse

The job writes its tables into a run folder under the session's checkpoint
folder, as when called from Python; the command prints the run's result.  With
``--root``, its tables stay in that folder and the next run goes on from them.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job runnable from the command line, by name."""
    from airloom.plans import collection, flattening, loading, modeling, quality, reporting, versions
    from airloom.streaming import history
    from airloom.streaming import jobs as streaming

    named = {}
    for module in (collection, flattening, loading, modeling, quality, reporting, versions, streaming, history):
        for name in getattr(module, "JOB_NAMES", {}):
            named[name] = getattr(module, module.JOB_NAMES[name])
    return named


def main(argv: list[str] | None = None) -> DataFrame:
    table = jobs()
    parser = argparse.ArgumentParser(prog="airloom", description="Run a named airloom job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--root", help="folder for the job's tables, to resume a stopped run or to go on from the last one")
    parser.add_argument("--now", type=datetime.fromisoformat, help="load time, zone-less UTC (scheduled_refresh: now unless given)")
    args = parser.parse_args(argv)
    options = {k: v for k in ("root", "now") if (v := getattr(args, k)) is not None}
    known = inspect.signature(table[args.job]).parameters
    for option in options:
        if option not in known:
            parser.error(f"{args.job} has no --{option}")
    if args.job == "scheduled_refresh":
        if args.root is None:
            parser.error("scheduled_refresh needs --root, where its tables stay between runs")
        options.setdefault("now", datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0))
    spark = SparkSession.builder.appName(f"airloom-{args.job}").getOrCreate()
    result = table[args.job](spark, args.base_dir, **options)
    result.show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main()
