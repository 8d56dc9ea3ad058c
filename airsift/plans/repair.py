"""Restoring good raw records that an hourly loader never brought to bronze.

Such a loader reads an hour folder once, at minute 45, and stops at a line's first bad
record. Bronze keeps no trace of the file a row came from, so raw records and bronze rows
are compared as multisets: of equal records, as many are appended as bronze has too few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airsift import session
from airsift.functions.paths import hour_folder
from airsift.operators import cleaning
from airsift.operators.landing import load_time
from airsift.schemas import BRONZE_COLUMNS
from airsift.sources import bronze as B

LATE_FILE = "late_file"
AFTER_ERROR = "after_error"
# Equal records are ranked in this many slices, so that no task holds all copies of one.
SLICES = 64


def with_cause(outcomes: DataFrame) -> DataFrame:
    """Good records of ``typed_outcomes`` (carrying ``arrived_at``) with the ``cause`` of their loss, or NULL."""
    good, _ = cleaning.split_typed(outcomes, ("arrived_at",))
    stops = outcomes.filter(F.col("reason").isin(cleaning.NOT_AN_OBJECT, cleaning.BAD_OBJECTID)) \
        .groupBy("file_path", "line_no").agg(F.min("pos").alias("_stop"))
    late = F.col("arrived_at") > load_time(hour_folder(F.col("file_path")))
    cause = F.when(late, F.lit(LATE_FILE)).when(F.col("pos") > F.col("_stop"), F.lit(AFTER_ERROR))
    return good.join(stops, ["file_path", "line_no"], "left").withColumn("cause", cause).drop("_stop", "arrived_at")


def record_digest() -> Column:
    """Stands for all 18 bronze values of a row; the time counts to the microsecond."""
    values = [F.unix_micros(c).alias(c) if c == "fecha_carg" else F.col(c) for c in BRONZE_COLUMNS]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def missing_records(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """The records (with ``cause``) that ``bronze`` lacks, counting copies.

    Where it lacks some of several equal records, those with a cause come first.
    """
    records = records.withColumn("_digest", record_digest())
    have = bronze.select(record_digest().alias("_digest")).groupBy("_digest").agg(F.count(F.lit(1)).alias("_have"))
    counts = records.groupBy("_digest").agg(F.count(F.lit(1)).alias("_all"), F.count("cause").alias("_lost")) \
        .join(have, "_digest", "left") \
        .select("_digest", "_all", "_lost", (F.col("_all") - F.coalesce("_have", F.lit(0))).alias("_short")) \
        .filter("_short > 0")
    short = records.join(counts, "_digest")
    plain = short.filter("_short = _all OR (_short = _lost AND cause IS NOT NULL)")
    # Only where causes don't settle it are copies ranked, slice by slice.
    mixed = short.filter("_short NOT IN (_all, _lost)").withColumn(
        "_slice", F.pmod(F.xxhash64("file_path", "line_no", "pos"), F.lit(SLICES))
        + F.when(F.col("cause").isNull(), SLICES).otherwise(0))
    before = Window.partitionBy("_digest").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = mixed.groupBy("_digest", "_slice").agg(F.count(F.lit(1)).alias("_n")) \
        .select("_digest", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_digest", "_slice").orderBy("file_path", "line_no", "pos"))
    ranked = mixed.withColumn("_rank", rank).join(sizes, ["_digest", "_slice"]) \
        .filter("_before + _rank <= _short")
    return plain.select(*records.columns).unionByName(ranked.select(*records.columns)).drop("_digest")


def repair_bronze(lines: DataFrame, bronze_path: str) -> DataFrame:
    """Append every good record of ``lines`` that bronze lacks; returns those records with their cause.

    ``lines`` has file_path, line_no, arrived_at and line. Afterwards bronze holds each good
    record as often as the raw files do, so a second repair appends nothing. ``cause`` is
    late_file, after_error, or NULL for a record that the loader should have brought.
    """
    spark = lines.sparkSession
    session.prepare(spark)
    records = session.saved(with_cause(cleaning.typed_outcomes(lines, carry=("arrived_at",))), "good-records")
    # Only partitions of dates that occur in the raw files are compared.
    dates = [r.d for r in records.select(F.to_date("fecha_carg").alias("d")).distinct().collect()]
    missing = session.saved(missing_records(records, B.read_bronze(spark, bronze_path, dates=dates)), "missing")
    B.append_bronze(missing, bronze_path)
    return missing
