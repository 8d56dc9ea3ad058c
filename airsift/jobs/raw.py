"""Jobs over stored API responses and the lines of landed raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift import session
from airsift.functions.paths import hour_folder
from airsift.operators import cleaning, curation, envelopes, landing
from airsift.plans import compaction
from airsift.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.landed_lines(spark, data_dir)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.responses(spark, data_dir)


def _set_aside(rows: DataFrame, path: str | None, name: str) -> None:
    """Append rejected rows to the table at ``path``, by default a new one in the work folder."""
    rows.write.mode("append").parquet(path or f"{session.work_dir(rows.sparkSession, name)}/rows")


def latest_hour_folder(lines: DataFrame):
    """The most recent hour folder of the landing area (the loader's "current hour")."""
    return lines.agg(F.max(hour_folder(F.col("file_path")))).first()[0]


def unwrap_envelopes(spark: SparkSession, data_dir: str, errors_path: str | None = None) -> DataFrame:
    """Snapshots of the successful responses; bodies that give none by error go to ``errors_path``."""
    responses = _responses(spark, data_dir).filter(F.col("http_status") == 200)
    sorted_out = session.saved(envelopes.sorted_responses(responses), "envelopes")
    _set_aside(envelopes.errors_of(sorted_out), errors_path, "envelope-errors")
    return sorted_out.filter(F.col("outcome") == "snapshot").select(*envelopes.SNAPSHOT_COLUMNS)


def envelope_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that failed, with their reason (the error log of the unwrap step)."""
    return envelopes.envelope_errors(_responses(spark, data_dir))


def arrival_partition_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.arrival_partition_paths(_responses(spark, data_dir))


def city_poll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.city_poll_summary(_responses(spark, data_dir))


def snapshot_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.snapshot_staleness(_responses(spark, data_dir).filter(F.col("http_status") == 200))


def response_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.response_retry_duplicates(_responses(spark, data_dir))


def scan_raw_hour(spark: SparkSession, data_dir: str, hour=None) -> DataFrame:
    """Lines of one hour folder; by default the latest hour folder present."""
    lines = _lines(spark, data_dir)
    hour = hour if hour is not None else latest_hour_folder(lines)
    if hour is None:
        return lines.select("file_path", "line_no", "line").limit(0)
    return landing.scan_raw_hour(lines, hour)


def explode_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = cleaning.explode_records(_lines(spark, data_dir))
    return recs.select("file_path", "line_no", F.col("pos").cast("int"), F.to_json("record").alias("record_json"))


def stringify_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stringify_geometry(cleaning.explode_records(_lines(spark, data_dir))) \
        .withColumn("pos", F.col("pos").cast("int"))


def coerce_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_station_ids(cleaning.explode_records(_lines(spark, data_dir))) \
        .withColumn("pos", F.col("pos").cast("int"))


def _split_rejects(spark: SparkSession, data_dir: str, policy: str, rejects_path: str | None) -> DataFrame:
    outcomes = cleaning.record_outcomes(_lines(spark, data_dir), policy)
    text = F.when(~F.col("kept"), cleaning.raw_text(outcomes)).alias("raw_text")
    fates = session.saved(outcomes.select("file_path", "line_no", F.col("pos").cast("int"), "station_id", "kept",
                                          "reason", text), f"{policy}-fates")
    _set_aside(fates.filter("NOT kept").select("file_path", "line_no", "pos", "reason", "raw_text"),
               rejects_path, f"{policy}-rejects")
    return fates.drop("raw_text")


def split_rejects_row_policy(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Fate of every record when a bad one costs only itself; rejects go to ``rejects_path``."""
    return _split_rejects(spark, data_dir, cleaning.ROW_POLICY, rejects_path)


def split_rejects_truncate_policy(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Fate of every record when a bad one also costs the rest of its line; rejects go to ``rejects_path``."""
    return _split_rejects(spark, data_dir, cleaning.TRUNCATE_POLICY, rejects_path)


def conform_bronze_records(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Records typed as bronze rows; those that don't fit go to ``rejects_path``."""
    outcomes = session.saved(cleaning.typed_outcomes(_lines(spark, data_dir)), "conform")
    good, rejects = cleaning.split_typed(outcomes)
    _set_aside(rejects, rejects_path, "schema-rejects")
    return good.withColumn("pos", F.col("pos").cast("int"))


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line or record with its first reason and raw text."""
    _, rejects = cleaning.conform_bronze(_lines(spark, data_dir))
    return rejects.withColumn("pos", F.col("pos").cast("int"))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.reject_reason_summary(_lines(spark, data_dir))


def raw_files_missed_by_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.raw_files_missed_by_hourly_load(_lines(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.arrival_lag_profile(_lines(spark, data_dir))


def late_rows_lost_by_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.late_rows_lost_by_cursor(_lines(spark, data_dir)).withColumn("pos", F.col("pos").cast("int"))


def compact_raw_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All landed files merged into the table at ``path`` (by default a new one); files, lines and
    bytes per city and day.

    Files that arrived within their hour are merged first and late ones then join their day,
    as with a merge after each day.
    """
    lines = _lines(spark, data_dir)
    path = path or f"{session.work_dir(spark, 'merged')}/lines"
    on_time = F.col("arrived_at") <= hour_folder(F.col("file_path")) + F.expr("INTERVAL 1 HOUR")
    compaction.merge_files(lines.filter(on_time), path)
    compaction.merge_files(lines, path)
    return compaction.merged_days(compaction.read_merged(spark, path))


def curate_latest_readings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One row per station reading, from its latest poll, written to the table at ``path``
    (by default a new one)."""
    good, _ = cleaning.conform_bronze(_lines(spark, data_dir))
    path = path or f"{session.work_dir(spark, 'curated')}/readings"
    curated = curation.latest_readings(good)
    curated.write.mode("overwrite").parquet(path)
    return spark.read.schema(curated.schema).parquet(path)


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types the raw records carry, to notice a changed format early."""
    return curation.schema_profile(_lines(spark, data_dir))
