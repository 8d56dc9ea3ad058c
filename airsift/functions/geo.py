"""Coordinates out of the stored ``geo_point_2d`` JSON text, and distances between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airsift.functions import jsonvalues as J

EARTH_KM = 6371.0


def coordinate(geo_point_text: Column, key: str) -> Column:
    """``lat`` or ``lon`` as a double: a JSON number or numeric text, else NULL.

    NULL when the text is NULL or not JSON, when it is not an object (a JSON string that
    itself holds JSON counts as not an object), or when the value is missing, null, an
    array, an object or non-numeric text.
    """
    return coordinate_of(J.parse(geo_point_text), key)


def coordinate_of(geo_point: Column, key: str) -> Column:
    """``lat`` or ``lon`` of an already parsed point (see ``coordinate``)."""
    v = J.field(geo_point, key)
    k = J.kind(v)
    return (
        F.when(k == "NUMBER", F.try_variant_get(v, "$", "double"))
        .when(k == "STRING", F.try_variant_get(v, "$", "string").try_cast("double"))
    )


def usable_place(lat: Column, lon: Column) -> Column:
    """Whether a pair of coordinates names a place on Earth."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere."""
    lat1, lon1, lat2, lon2 = map(F.radians, (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
