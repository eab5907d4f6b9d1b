"""Run one job from the command line.

    python -m barwise <job> <tables_dir> [--out <folder>] [--show N]

<job> is a job name such as stock_volatility_profile, daily_run or
streaming_bar_ingest; `python -m barwise --list` prints them all.  Results
of jobs that do not write a table themselves are written as Parquet to
--out when given, else a few rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from barwise.plans import analytics, checks, loading, streams
from barwise.session import configure

MODULES = (analytics, loading, checks, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="barwise")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a job parameter, such as run_date=2025-02-18 or out_dir=PATH")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    from pyspark.sql import SparkSession

    spark = configure(SparkSession.builder.appName(f"barwise-{args.job}").getOrCreate())
    result = registry[args.job](spark, args.tables_dir, **dict(x.split("=", 1) for x in args.set))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
