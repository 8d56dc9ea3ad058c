"""Publishing the daily and hourly tables only where their assertions hold.

New tables are built aside. Each date partition is judged alone, and only partitions without
errors replace their published version, so readers never see a bad date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift import session
from airsift.operators import quality
from airsift.plans import marts as P
from airsift.sources import marts as M

CHECKED = ("daily", "hourly")


def judged_partitions(staged_root: str, readings: DataFrame, city: str) -> DataFrame:
    """Rows, failed assertions and fitness of each date of the tables under ``staged_root``."""
    spark = readings.sparkSession
    parts = []
    for name, key, ranges in (("daily", "day", quality.DAILY_MEAN_RANGES), ("hourly", "hour_start", ())):
        spec = M.MARTS[name]
        rows = M.read_mart(spark, staged_root, spec, with_partition=True)
        parts.append(quality.partition_failures(rows, spec.partition, quality.mart_assertions(key, city, ranges))
                     .select(F.lit(name).alias("mart"), "*", (F.col("errors") == 0).alias("published")))
    return parts[0].unionByName(parts[1])


def publish_checked(readings: DataFrame, staged_root: str, gold_root: str, city: str) -> DataFrame:
    """Build both tables under ``staged_root`` and publish their good dates to ``gold_root``.

    Returns one row per table and date: mart, partition_date, row_count, errors, warnings and
    published. Warnings hold nothing back. A date with errors keeps the rows published earlier;
    a date that no longer has readings loses them.
    """
    spark = readings.sparkSession
    session.prepare(spark)
    P.build_marts(readings, staged_root, CHECKED)
    verdicts = session.saved(judged_partitions(staged_root, readings, city), "verdicts")
    dates = {name: {} for name in CHECKED}
    for row in verdicts.select("mart", "partition_date", "published").collect():
        dates[row.mart][row.partition_date] = row.published
    for name, found in dates.items():
        spec = M.MARTS[name]
        good = M.read_mart(spark, staged_root, spec, with_partition=True) \
            .filter(F.col(spec.partition).isin(*[day for day, published in found.items() if published]))
        M.write_mart(good.select(*spec.columns), gold_root, spec, "overwrite_partitions")
        for day in set(M.partition_dates(spark, gold_root, spec)) - set(found):
            M.clear_partition(spark, gold_root, spec, day)
    return verdicts
