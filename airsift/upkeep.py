"""Keep lasting bronze and gold tables current from the command line.

    python -m airsift.upkeep create BRONZE
    python -m airsift.upkeep load RAW BRONZE REJECTS --hour 2026-01-05T09
    python -m airsift.upkeep load RAW BRONZE REJECTS --checkpoint FOLDER
    python -m airsift.upkeep sync RAW BRONZE GOLD REJECTS --checkpoint FOLDER
    python -m airsift.upkeep refresh BRONZE GOLD [--full] [--as-of DATE]
    python -m airsift.upkeep rebuild BRONZE GOLD DATE [DATE ...]
    python -m airsift.upkeep check GOLD

``load`` appends one UTC hour folder of landed files, or every file not loaded before.
``sync`` does the same for new files and updates all gold rows they affect, late readings
included. ``refresh`` merges new readings into the gold tables; ``rebuild`` recomputes given dates.
``check`` prints the assertions on the daily and hourly tables and exits with 1 if one fails.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from airsift import session
from airsift.operators import quality
from airsift.operators.readings import DEFAULT_CITY, normalize_readings
from airsift.plans import loading, marts
from airsift.sources.bronze import create_bronze, read_bronze
from airsift.sources.marts import MARTS, read_mart
from airsift.streaming.lake import keep_current


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airsift.upkeep", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    create = commands.add_parser("create", help="make an empty bronze table")
    create.add_argument("bronze")

    load = commands.add_parser("load", help="append landed files to bronze")
    for name in ("raw", "bronze", "rejects"):
        load.add_argument(name)
    which = load.add_mutually_exclusive_group(required=True)
    which.add_argument("--hour", type=datetime.fromisoformat, help="one UTC hour folder")
    which.add_argument("--checkpoint", help="every file that this checkpoint hasn't seen")

    sync = commands.add_parser("sync", help="load new files and update the gold rows they affect")
    for name in ("raw", "bronze", "gold", "rejects"):
        sync.add_argument(name)
    sync.add_argument("--checkpoint", required=True, help="lasting record of the loaded files")

    refresh = commands.add_parser("refresh", help="merge new readings into the gold tables")
    rebuild = commands.add_parser("rebuild", help="recompute dates of the gold tables")
    for command in (refresh, rebuild):
        command.add_argument("bronze")
        command.add_argument("gold")
    refresh.add_argument("--full", action="store_true", help="build all tables anew")
    refresh.add_argument("--as-of", type=date.fromisoformat, help="date the weekly lookback counts from (today, UTC)")
    rebuild.add_argument("dates", nargs="+", type=date.fromisoformat)

    check = commands.add_parser("check", help="run the assertions on the gold tables")
    check.add_argument("gold")
    for command in (sync, refresh, rebuild, check):
        command.add_argument("--city", default=DEFAULT_CITY)
    return parser


def run(spark: SparkSession, argv: list[str] | None = None) -> int:
    """Carry out one command; returns the exit status."""
    args = _parser().parse_args(argv)
    session.prepare(spark)
    if args.command == "create":
        create_bronze(spark, args.bronze)
    elif args.command == "load":
        loading.load_bronze(spark, args.raw, args.bronze, args.rejects, args.hour, args.checkpoint)
    elif args.command == "sync":
        keep_current(spark, args.raw, args.bronze, args.gold, args.rejects, args.checkpoint, args.city)
    elif args.command == "check":
        stored = [read_mart(spark, args.gold, MARTS[name]) for name in ("daily", "hourly")]
        results = quality.run_mart_checks(*stored, args.city).collect()
        for r in results:
            print(f"{r.status:4} {r.mart} {r.check} {r.column_name}: {r.failures}")
        return int(any(r.status == "fail" for r in results))
    else:
        readings = normalize_readings(read_bronze(spark, args.bronze), args.city)
        if args.command == "rebuild":
            marts.rebuild_partitions(readings, args.gold, args.dates)
        elif args.full:
            marts.build_marts(readings, args.gold)
        else:
            marts.refresh_marts(readings, args.gold, args.as_of or datetime.now(timezone.utc).date())
    return 0


if __name__ == "__main__":
    raise SystemExit(run(SparkSession.builder.appName("airsift-upkeep").getOrCreate()))
