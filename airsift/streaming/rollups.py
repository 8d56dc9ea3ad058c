"""Streams over bronze: hourly and daily statistics kept current, and PM2.5 alerts.

Each batch is reduced to exact partial results (decimal sums, counts, extremes), which are
filed by date and batch beside the target table. The dates that a batch touches are then
finished anew from their partials and replace those partitions. So a late reading still
updates its hour, a replayed batch replaces its own share, and no state is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airsift import session
from airsift.functions import bands
from airsift.operators import readings as R
from airsift.operators import rollups
from airsift.schemas import BRONZE_SCHEMA
from airsift.sources import bronze as B
from airsift.sources import marts as M

# Alerts table: one row per reading whose PM2.5 reaches the hazardous band.
ALERTS = M.MartSpec("pm25_alerts", ("station_id", "measured_at", "pm25", "copies"), "alert_date",
                    "to_date(measured_at)", ("station_id", "measured_at"), "measured_at", True)
HAZARD_FLOOR = bands.PM25_BANDS[-1][0]  # above the last bounded band is "Peligrosa"


def bronze_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    return (spark.readStream.schema(BRONZE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def _start(spark: SparkSession, source_dir: str, gold_root: str, spec: M.MartSpec, checkpoint: str,
           partial: Callable[[DataFrame], DataFrame], finish: Callable[[DataFrame], DataFrame], time_column: str,
           max_files_per_trigger: int, available_now: bool) -> StreamingQuery:
    """Start a stream that keeps the table ``spec`` equal to ``finish(partial(rows))`` over all rows
    read so far; ``time_column`` of the partials gives the date they are filed under."""
    session.prepare(spark)
    stored = f"{M.mart_path(gold_root, spec.name)}_partials"

    def sink(batch: DataFrame, batch_id: int) -> None:
        partials = partial(batch).withColumn("partial_date", F.to_date(time_column)) \
            .withColumn(B.BATCH, F.lit(batch_id)).persist()
        try:
            dates = [r[0] for r in partials.select("partial_date").distinct().collect()]
            if not dates:
                return
            partials.hint("rebalance", "partial_date").write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("partial_date", B.BATCH).parquet(stored)
            touched = batch.sparkSession.read.schema(partials.schema).parquet(stored) \
                .filter(F.col("partial_date").isin(dates))
            M.write_mart(finish(touched), gold_root, spec, "overwrite_partitions")
        finally:
            partials.unpersist()

    writer = bronze_stream(spark, source_dir, max_files_per_trigger).writeStream \
        .foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_hourly_rollup(spark: SparkSession, source_dir: str, gold_root: str, checkpoint: str,
                        city: str = R.DEFAULT_CITY, max_files_per_trigger: int = 1000,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the hourly table equal to ``hourly_rollup`` over every bronze row read so far."""
    return _start(spark, source_dir, gold_root, M.MARTS["hourly"], checkpoint,
                  lambda rows: rollups.hourly_partials(R.normalize_readings(rows, city)),
                  lambda partials: rollups.hourly_from_partials(rollups.merged_partials(partials)),
                  "hour_start", max_files_per_trigger, available_now)


def start_daily_upsert(spark: SparkSession, source_dir: str, gold_root: str, checkpoint: str,
                       city: str = R.DEFAULT_CITY, max_files_per_trigger: int = 1000,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the daily table equal to ``daily_rollup`` over every bronze row read so far."""
    return _start(spark, source_dir, gold_root, M.MARTS["daily"], checkpoint,
                  lambda rows: rollups.hourly_partials(R.normalize_readings(rows, city)),
                  rollups.daily_from_partials, "hour_start", max_files_per_trigger, available_now)


def pm25_alerts(bronze: DataFrame) -> DataFrame:
    """One alert per reading (station, time) with a PM2.5 above the hazardous floor."""
    hot = bronze.filter(F.col("fecha_carg").isNotNull() & (F.col("pm25") > HAZARD_FLOOR))
    return hot.groupBy(F.col("objectid").alias("station_id"), F.col("fecha_carg").alias("measured_at")).agg(
        F.max("pm25").alias("pm25"), F.count(F.lit(1)).alias("copies"))


def start_pm25_alerts(spark: SparkSession, source_dir: str, gold_root: str, checkpoint: str,
                      max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Maintain the alerts table: each hazardous reading once, with its peak and copy count."""
    return _start(spark, source_dir, gold_root, ALERTS, checkpoint, pm25_alerts,
                  lambda alerts: alerts.groupBy("station_id", "measured_at").agg(
                      F.max("pm25").alias("pm25"), F.sum("copies").alias("copies")),
                  "measured_at", max_files_per_trigger, available_now)


PM25_ALERTS_SQL = f"""
SELECT objectid AS station_id, fecha_carg AS measured_at, max(pm25) AS pm25, count(*) AS copies
FROM bronze_readings WHERE fecha_carg IS NOT NULL AND pm25 > {HAZARD_FLOOR} GROUP BY 1, 2"""
