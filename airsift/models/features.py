"""Feature columns shared by the models: pollutants with missing-value flags, zone indices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stand-in for a missing concentration; trees split it away from real (non-negative) values.
MISSING = -1.0


def pollutant_features(df: DataFrame, pollutants: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add ``f_x`` (value or MISSING) and ``has_x`` (0/1) for each pollutant."""
    cols = []
    for p in pollutants:
        df = df.withColumn(f"f_{p}", F.coalesce(F.col(p), F.lit(MISSING))) \
               .withColumn(f"has_{p}", F.col(p).isNotNull().cast("double"))
        cols += [f"f_{p}", f"has_{p}"]
    return df, cols


def category_indexers(columns: Sequence[str]):
    """StringIndexers for text categories (NULL and unseen values get their own index)."""
    from pyspark.ml.feature import StringIndexer

    return [StringIndexer(inputCol=c, outputCol=f"i_{c}", handleInvalid="keep") for c in columns]


def with_known_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    for c in columns:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit("(none)")))
    return df
