"""Numeric helpers: great-circle distance and half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km: 2·R·asin(min(1, √a))."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    # products in this order give bit-identical doubles to the rule's definition
    a = F.sin(dlat / 2) * F.sin(dlat / 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(
        dlon / 2
    ) * F.sin(dlon / 2)
    return F.lit(EARTH_RADIUS_KM) * (F.lit(2.0) * F.asin(F.least(F.lit(1.0), F.sqrt(a))))


def round_half_up(x: Column, digits: int) -> Column:
    """floor(x·10^d + 0.5) / 10^d in doubles; Spark's round() rounds the
    decimal value instead and gives 1.01 for 1.005 where this gives 1.0. Values too large to have such
    decimals stay as they are."""
    scale = float(10**digits)
    return F.when(F.abs(x) * scale < 2.0**53, F.floor(x * scale + 0.5).cast("double") / scale).otherwise(x)
