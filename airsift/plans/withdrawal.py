"""Taking wrongly landed raw files back out of a lake.

Bronze keeps no trace of the file a row came from, and files often repeat each other's
readings. So a withdrawal doesn't look for a file's rows: it leaves each of its records in bronze as
often as the files that stay hold it. The list of withdrawn files lasts with the lake.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airsift import session
from airsift.functions import calendar
from airsift.functions.paths import hour_folder
from airsift.operators import cleaning
from airsift.operators import readings as R
from airsift.plans import marts as P
from airsift.plans.repair import record_digest
from airsift.schemas import BRONZE_COLUMNS
from airsift.sources import bronze as B


def _surplus(records: DataFrame, stored: DataFrame) -> DataFrame:
    """``_digest, load_batch, _less``: how many copies of a record each load has to give up.

    ``records`` are the good raw records with ``_chosen`` and ``_gone`` of their file.
    """
    wanted = records.groupBy("_digest").agg(
        F.max("_chosen").alias("_chosen"), F.count_if(~F.col("_gone")).alias("_stay")).filter("_chosen")
    have = stored.groupBy("_digest", B.BATCH).agg(F.count(F.lit(1)).alias("_n"))
    of_record = Window.partitionBy("_digest")
    before = of_record.orderBy(B.BATCH).rowsBetween(Window.unboundedPreceding, -1)
    # The copies are equal, so it doesn't matter which go: those of the first loads do.
    return have.join(wanted, "_digest") \
        .withColumn("_over", F.sum("_n").over(of_record) - F.col("_stay") - F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .select("_digest", B.BATCH, F.least("_n", "_over").alias("_less")).filter("_less > 0")


def _without(stored: DataFrame, surplus: DataFrame) -> DataFrame:
    """``stored`` with so many copies less; equal rows are counted, never ranked."""
    key = ["_digest", B.BATCH]
    fewer = stored.join(surplus, key).groupBy(*key, B.PARTITION).agg(
        (F.count(F.lit(1)) - F.first("_less")).alias("_keep"), F.first(F.struct(*BRONZE_COLUMNS)).alias("_row")) \
        .filter("_keep > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_keep").cast("int"))))
    columns = [B.PARTITION, B.BATCH]
    return stored.join(surplus, key, "left_anti").select(*BRONZE_COLUMNS, *columns) \
        .unionByName(fewer.select("_row.*", *columns))


def withdraw_files(lines: DataFrame, bronze_path: str, gold_root: str, withdrawn_path: str, start: datetime, end: datetime,
                   city: str = R.DEFAULT_CITY) -> None:
    """Withdraw the files whose hour folder is from ``start`` to before ``end``.

    ``lines`` (file_path, line_no, line) are those of all landed files, withdrawn ones included.
    ``withdrawn_path`` lists the files withdrawn so far and is created by the first withdrawal. The
    list is written first and all else follows from it, so a withdrawal that broke off is finished by repeating
    it, and repeating a finished one changes nothing. Gold is computed anew for the dates of
    withdrawn readings, and for their weeks; other partitions keep their files.
    """
    spark = lines.sparkSession
    session.prepare(spark)
    folder = hour_folder(F.col("file_path"))
    chosen = F.coalesce((folder >= calendar.utc(start)) & (folder < calendar.utc(end)), F.lit(False))
    lines.filter(chosen).select("file_path").distinct().write.mode("append").parquet(withdrawn_path)
    gone = spark.read.schema("file_path string").parquet(withdrawn_path).distinct().withColumn("_gone", F.lit(True))

    good, _ = cleaning.split_typed(cleaning.typed_outcomes(lines))
    records = session.saved(
        good.join(gone, "file_path", "left").select(
            record_digest().alias("_digest"), F.to_date("fecha_carg").alias("day"), chosen.alias("_chosen"),
            F.coalesce("_gone", F.lit(False)).alias("_gone")), "raw-records")
    dates = [r.day for r in records.filter("_chosen").select("day").distinct().collect()]
    if not dates:
        return
    stored = B.read_partitions(spark, bronze_path, dates).withColumn("_digest", record_digest())
    surplus = session.saved(_surplus(records, stored), "surplus")
    touched = stored.join(surplus, ["_digest", B.BATCH], "left_semi").select(B.PARTITION, B.BATCH).distinct().collect()
    if touched:
        B.replace_partitions(_without(stored, surplus), bronze_path, [tuple(r) for r in touched])
    days = [d for d in dates if d is not None]
    P.update_dates(lambda some: R.normalize_readings(B.read_bronze(spark, bronze_path, dates=some), city),
                   gold_root, days, clear=True)
