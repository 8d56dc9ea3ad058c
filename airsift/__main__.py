"""Run one job from the command line.

    python -m airsift JOB DATA_DIR [--out PATH] [--show N]

JOB is a job name from ``airsift.jobs`` (for example ``daily_rollup`` or
``build_gold_marts_full``); DATA_DIR holds the tables as ``{name}.parquet``. The result is
written as Parquet to PATH, or its first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from airsift.jobs import gold, loading, marts, models, raw, reports

MODULES = (gold, raw, reports, marts, loading, models)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="airsift", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"airsift-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
