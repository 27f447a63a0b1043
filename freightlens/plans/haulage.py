"""Distances between the origins and destinations of shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.sources.tables import Tables

EARTH_KM = 6371.0
# Decimal degrees as typed: a sign, digits, and more digits after a point or comma; white space may surround them.
DEGREES = r"^[\s\p{Z}]*([+-]?[0-9]+(?:[.,][0-9]+)?)[\s\p{Z}]*$"


def degrees(text: Column | str, limit: int) -> Column:
    """A typed coordinate as a number; NULL unless well written and within ``limit`` degrees of 0."""
    value = F.translate(F.regexp_extract(text, DEGREES, 1), ",", ".").try_cast("double")
    return F.when(F.abs(value) <= limit, value)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance over the surface of a sphere of the earth's size (haversine formula)."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def haul_distances(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Distance of every shipment and its cost per kilometre; NULL where a coordinate is missing or unusable."""
    ends = [degrees(f"{end}_{axis}", limit) for end in ("origin", "destination") for axis, limit in (("lat", 90), ("lng", 180))]
    return (t.shipments.select("id", "shipping_cost", great_circle_km(*ends).alias("distance_km"))
            .select("id", "distance_km", F.when(F.col("distance_km") > 0, F.col("shipping_cost").cast("double") / F.col("distance_km"))
                    .alias("cost_per_km")))


haul_distances_job = as_job(haul_distances)
