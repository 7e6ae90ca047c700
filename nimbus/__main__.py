"""Run one batch job over a tables folder from the command line.

    spark-submit -m nimbus JOB TABLES_DIR [--out PATH] [--show N]
    python -m nimbus --list

Without ``--out`` the first rows are shown; with it the result is written as
a new Parquet table at PATH (an existing path is an error).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from nimbus.plans import batch

# Helpers of the batch module that are not jobs over a tables folder.
NOT_JOBS = {"land", "fit_and_save", "naive_bayes_fit_csv", "quarantined_records"}


def jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(batch, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if (fn.__module__ == batch.__name__ and not name.startswith("_")
                and name not in NOT_JOBS and rest_optional
                and [p.name for p in params[:2]] == ["spark", "tables_dir"]):
            out[name] = fn
    return out


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="nimbus", description=__doc__.split("\n\n")[0])
    ap.add_argument("job", nargs="?")
    ap.add_argument("tables_dir", nargs="?")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        ap.error(f"unknown job or missing tables folder; jobs: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"nimbus-{args.job}").getOrCreate()
    df = available[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
