"""Command line: run one job over a folder of tables.

    python -m shockpanel list
    python -m shockpanel JOB FOLDER [--out PATH] [--show N]

``--out`` writes the result as Parquet (replacing PATH); otherwise the first
``--show`` rows are printed. The Spark session comes from the environment
(``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import jobs


def available_jobs() -> dict[str, object]:
    """Every public job function of :mod:`shockpanel.plans.jobs` taking (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shockpanel", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = SparkSession.builder.appName(f"shockpanel-{args.job}").getOrCreate()
    result = found[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
