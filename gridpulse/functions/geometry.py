"""Planar geometry on WGS84 degrees, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree used to report snap distances.
KM_PER_DEGREE = 111.0


def distance_deg(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Euclidean distance in degrees, lat and lng as plane coordinates."""
    return F.sqrt((lat1 - lat2) * (lat1 - lat2) + (lng1 - lng2) * (lng1 - lng2))


def ring_geometry(ring: Column) -> Column:
    """Struct of area centroid, bounds and absolute area of a polygon ring.

    The cross products of neighbouring points are summed in one pass. Points
    are taken relative to the first one, so that nearby large numbers do not
    cancel and it makes no difference whether the first point is repeated at
    the end. Orientation does not change any value.
    """
    first = F.get(ring, F.lit(0))
    x0, y0 = first["lng"], first["lat"]

    def add(sums: Column, point: Column) -> Column:
        x, y = point["lng"] - x0, point["lat"] - y0
        cross = sums["x"] * y - x * sums["y"]
        return F.struct(
            x.alias("x"),
            y.alias("y"),
            (sums["c"] + cross).alias("c"),
            (sums["cx"] + (sums["x"] + x) * cross).alias("cx"),
            (sums["cy"] + (sums["y"] + y) * cross).alias("cy"),
        )

    sums = F.aggregate(ring, F.struct(*[F.lit(0.0).alias(n) for n in ("x", "y", "c", "cx", "cy")]), add)
    area2 = sums["c"]
    lngs = F.transform(ring, lambda p: p["lng"])
    lats = F.transform(ring, lambda p: p["lat"])
    return F.struct(
        (y0 + sums["cy"] / (3.0 * area2)).alias("center_lat"),
        (x0 + sums["cx"] / (3.0 * area2)).alias("center_lng"),
        F.array_min(lats).alias("min_lat"),
        F.array_min(lngs).alias("min_lng"),
        F.array_max(lats).alias("max_lat"),
        F.array_max(lngs).alias("max_lng"),
        F.abs(area2 / 2.0).alias("ring_area"),
    )
