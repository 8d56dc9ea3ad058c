"""Reading the network's tables from a data folder.

A data folder holds one Parquet dataset per table, ``{root}/{name}.parquet``. Each
project table is read with its declared schema, so a scan never infers types and only
the columns a query selects are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airsift.schemas import BRONZE_SCHEMA, LANDED_LINES_SCHEMA, RESPONSES_SCHEMA

_SCHEMAS = {
    "bronze_readings": BRONZE_SCHEMA,
    "air_responses": RESPONSES_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; project tables get their declared schema."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        # Bronze's id is declared NOT NULL for writers; readers accept what is stored.
        reader = reader.schema(_nullable(schema))
    return reader.parquet(table_path(root, name))


def _nullable(schema):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_readings")


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "air_responses")


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_lines")
