"""The station dimension: which name, address, zone, emission type and pollutants held when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("station_name", "address", "zone_type", "emission_type", "parameters")


def station_history(readings: DataFrame) -> DataFrame:
    """Versions of each station's attributes: the longest runs of times with equal values.

    At each time an attribute has the value that most of that time's readings hold (the least of
    equally common ones); if none has a value, the one before stays. ``valid_to`` is the next
    version's ``valid_from``. A station may hold a large share of all readings, so readings are
    first reduced to distinct times, times are compared within one day, and only the
    runs found there (at least one a day) are put together per station.
    """
    times = readings.groupBy("station_id", "measured_at").agg(
        F.count(F.lit(1)).alias("rows"), *[F.mode(a, True).alias(a) for a in ATTRIBUTES]) \
        .withColumn("day", F.to_date("measured_at"))
    day, station = ["station_id", "day"], Window.partitionBy("station_id")
    # What each day starts from: the last known values of all days before it.
    last = times.groupBy(*day).agg(*[F.max_by(a, F.when(F.col(a).isNotNull(), F.col("measured_at"))).alias(a)
                                     for a in ATTRIBUTES])
    before = station.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*day, F.struct(*[F.last(a, True).over(before).alias(a) for a in ATTRIBUTES]).alias("carried"))

    in_day = Window.partitionBy(*day).orderBy("measured_at")
    filled = times.join(carried, day).withColumn("values", F.struct(*[
        F.coalesce(F.last(a, True).over(in_day), F.col(f"carried.{a}")).alias(a) for a in ATTRIBUTES]))
    changed = (~F.col("values").eqNullSafe(F.lag("values").over(in_day))).cast("int")
    runs = filled.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_day)) \
        .groupBy(*day, "run").agg(F.min("measured_at").alias("start"), F.first("values").alias("values"),
                                  F.sum("rows").alias("rows"))

    in_order = station.orderBy("start")
    new = (~F.col("values").eqNullSafe(F.lag("values").over(in_order))).cast("int")
    versions = runs.withColumn("new", new).withColumn("version", F.sum("new").over(in_order)) \
        .groupBy("station_id", "version").agg(F.min("start").alias("valid_from"), F.first("values").alias("values"),
                                              F.sum("rows").alias("reading_count"))
    return versions.select("station_id", "valid_from", F.lead("valid_from").over(station.orderBy("valid_from")).alias("valid_to"),
                           "values.*", "reading_count")


def station_history_sql(source: str) -> str:
    """Reference SQL over silver readings given as a query."""
    common = ",\n    ".join(
        f"(SELECT {a} FROM s x WHERE x.station_id = t.station_id AND x.measured_at = t.measured_at AND {a} IS NOT NULL"
        f" GROUP BY {a} ORDER BY count(*) DESC, {a} LIMIT 1) AS {a}" for a in ATTRIBUTES)
    filled = ", ".join(f"last_value({a} IGNORE NULLS) OVER w AS {a}" for a in ATTRIBUTES)
    values = ", ".join(ATTRIBUTES)
    return f"""
WITH s AS ({source}),
t AS (SELECT station_id, measured_at, count(*) AS n FROM s GROUP BY 1, 2),
m AS (SELECT station_id, measured_at, n,
    {common} FROM t),
f AS (SELECT station_id, measured_at, n, {filled} FROM m WINDOW w AS (PARTITION BY station_id ORDER BY measured_at)),
c AS (SELECT *, coalesce([{values}] IS DISTINCT FROM lag([{values}]) OVER (PARTITION BY station_id ORDER BY measured_at), true)
    AS new FROM f),
v AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY station_id ORDER BY measured_at) AS version FROM c),
g AS (SELECT station_id, version, min(measured_at) AS valid_from, {values}, CAST(sum(n) AS BIGINT) AS reading_count
  FROM v GROUP BY station_id, version, {values})
SELECT station_id, valid_from, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to,
  {values}, reading_count FROM g"""
