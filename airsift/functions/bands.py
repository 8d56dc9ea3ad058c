"""Severity bands: ordered inclusive upper bounds, first match wins.

A band list is data: ``[(upper_bound, label), ...]`` in ascending order, plus the label
for values above the last bound and the label for NULL. Negative values fall in the
first band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# PM2.5 reading bands (µg/m³): upper bounds and labels, as the detail table reports them.
PM25_BANDS = ((5, "Excelente"), (10, "Buena"), (15, "Moderada"), (25, "Pobre"), (35, "Muy Pobre"))
PM25_TOP = "Peligrosa"
# NO2 reading bands (µg/m³); there is no "Muy Pobre" band for NO2.
NO2_BANDS = ((10, "Excelente"), (25, "Buena"), (40, "Moderada"), (50, "Pobre"))
NO2_TOP = "Peligrosa"
# Weekly bands on the unrounded mean PM2.5 of the week.
WEEK_BANDS = ((10, "Semana Buena"), (15, "Semana Moderada"), (25, "Semana Pobre"))
WEEK_TOP = "Semana Muy Contaminada"
# Label for a missing value.
NO_DATA = "Sin Datos"


def band(value: Column, bounds: Sequence[tuple[float, str]], top: str, no_data: str = NO_DATA) -> Column:
    """Classify ``value`` by inclusive upper bounds; NULL gets ``no_data``."""
    expr = F.when(value.isNull(), F.lit(no_data))
    for upper, label in bounds:
        expr = expr.when(value <= F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(top))


def pm25_band(value: Column) -> Column:
    return band(value, PM25_BANDS, PM25_TOP)


def no2_band(value: Column) -> Column:
    return band(value, NO2_BANDS, NO2_TOP)


def week_band(mean_pm25: Column) -> Column:
    return band(mean_pm25, WEEK_BANDS, WEEK_TOP)


def band_sql(column: str, bounds: Sequence[tuple[float, str]], top: str, no_data: str = NO_DATA) -> str:
    """The same classification as a SQL ``CASE`` expression (for reference SQL)."""
    parts = [f"WHEN {column} IS NULL THEN '{no_data}'"]
    parts += [f"WHEN {column} <= {upper} THEN '{label}'" for upper, label in bounds]
    return "CASE " + " ".join(parts) + f" ELSE '{top}' END"
