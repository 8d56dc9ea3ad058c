"""One authoritative row per station reading, and a profile of the fields the raw records carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions import jsonvalues as J
from airsift.functions.paths import hour_folder
from airsift.operators import cleaning
from airsift.schemas import BRONZE_COLUMNS, POLLUTANTS

CURATED_COLUMNS = ("station_id", "measured_at", "station_name", "reported_status", *POLLUTANTS,
                   "file_path", "line_no", "pos", "record_count", "revised")
# Poll time in a raw file's name.
_POLL_TIME = r"_([0-9]{8}_[0-9]{6})\.json$"


def latest_readings(records: DataFrame) -> DataFrame:
    """The record of the latest poll for each station and time, out of typed records with lineage.

    The poll time is the stamp in the file name; ties go to the greatest file path, line and
    position. The order of loading plays no part. ``revised`` tells that a reading's records
    differ in a pollutant. One aggregation with partial results; records without a time are left out.
    """
    order = F.struct(F.regexp_extract("file_path", _POLL_TIME, 1), "file_path", "line_no", "pos")
    values = F.struct(F.col("nombre").alias("station_name"), F.col("calidad_am").alias("reported_status"), *POLLUTANTS,
                      "file_path", "line_no", F.col("pos").cast("int").alias("pos"))
    differs = F.lit(False)
    for p in POLLUTANTS:
        some_missing = (F.count(p) > 0) & (F.count(p) < F.count(F.lit(1)))
        differs = differs | some_missing | F.coalesce(F.min(p) != F.max(p), F.lit(False))
    return records.filter(F.col("fecha_carg").isNotNull()) \
        .groupBy(F.col("objectid").alias("station_id"), F.col("fecha_carg").alias("measured_at")).agg(
            F.max_by(values, order).alias("_latest"), F.count(F.lit(1)).alias("record_count"), differs.alias("revised")) \
        .select("station_id", "measured_at", "_latest.*", "record_count", "revised").select(*CURATED_COLUMNS)


def schema_profile(lines: DataFrame) -> DataFrame:
    """Every field and JSON type in the raw records, with counts and the hour folders it was seen in.

    ``known`` tells whether bronze has a column of that name. Works for any fields: each
    record is taken apart into its keys, and counts are summed before the shuffle.
    """
    hour = hour_folder(F.col("file_path"))
    fields = cleaning.explode_records(lines).filter(J.is_object(F.col("record"))) \
        .select(hour.alias("_hour"), F.explode(F.col("record").try_cast("map<string,variant>")).alias("field", "_value"))
    # A JSON null may arrive as SQL NULL once it is a map value.
    kind = F.lower(F.coalesce(J.kind(F.col("_value")), F.lit("null")))
    return fields.groupBy("field", kind.alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("_hour").alias("first_hour"), F.max("_hour").alias("last_hour")) \
        .withColumn("known", F.col("field").isin(*BRONZE_COLUMNS))


LATEST_READINGS_SQL = f"""
WITH g AS (SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY
    regexp_extract(file_path, '{_POLL_TIME}', 1) DESC, file_path DESC, line_no DESC, pos DESC) AS rank
  FROM ({cleaning.GOOD_RECORDS_SQL}) WHERE fecha_carg IS NOT NULL),
c AS (SELECT objectid, fecha_carg, count(*) AS record_count,
    count(DISTINCT [{", ".join(POLLUTANTS)}]) > 1 AS revised FROM g GROUP BY 1, 2)
SELECT g.objectid AS station_id, g.fecha_carg AS measured_at, nombre AS station_name, calidad_am AS reported_status,
  {", ".join(POLLUTANTS)}, file_path, line_no, pos, record_count, revised
FROM g JOIN c ON g.objectid = c.objectid AND g.fecha_carg = c.fecha_carg WHERE rank = 1"""

SCHEMA_PROFILE_SQL = f"""
WITH rec AS ({cleaning.RECORDS_SQL}),
f AS (SELECT file_path, r, unnest(list_distinct(json_keys(r))) AS field FROM rec WHERE json_type(r) = 'OBJECT'),
t AS (SELECT field, json_type(json_extract(r, '$."' || field || '"')) AS type,
    strptime(regexp_extract(file_path, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d/%H')
      AT TIME ZONE 'UTC' AS hour FROM f)
SELECT field, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
    ELSE lower(type) END AS json_type,
  count(*) AS records, min(hour) AS first_hour, max(hour) AS last_hour,
  field IN ({", ".join(f"'{c}'" for c in BRONZE_COLUMNS)}) AS known
FROM t GROUP BY ALL"""
