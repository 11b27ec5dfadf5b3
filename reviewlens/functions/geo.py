"""Great-circle distance and spatial bucketing expressions.

Distances use the haversine formula on a sphere of radius 6,371,000 m and
1609.34 m per mile.  Points are bucketed into Earth-centred cubes for the
radius join: two points within ``r`` miles along the surface are within ``r``
in straight-line distance too, so they always fall in the same or adjacent
cubes when the cube edge is at least ``r``; that holds at the poles and
across the antimeridian as well.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371.0e3   # metres
METRES_PER_MILE = 1609.34


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle miles between two points given in degrees; NULL if any is NULL."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dphi / 2), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2))
    # Rounding can push ``a`` a hair above 1 for antipodal points; clamp with
    # ``when`` so that a NULL input stays NULL.
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    c = 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))
    return c * F.lit(EARTH_RADIUS_M) / F.lit(METRES_PER_MILE)


def ecef(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres of a point in degrees."""
    phi, lmb = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def cube_edge_m(miles: float) -> float:
    """Cube edge for a radius: a hair above the radius, so rounding loses no pair."""
    return miles * METRES_PER_MILE * (1 + 1e-9) + 1e-6


def cube_cell(lat, lon, miles: float) -> Column:
    """The cube holding a point, as a struct of three integer indices."""
    edge = cube_edge_m(miles)
    x, y, z = ecef(lat, lon)
    return F.struct(F.floor(x / edge).alias("cx"), F.floor(y / edge).alias("cy"),
                    F.floor(z / edge).alias("cz"))


# The 27 offsets from a cube to itself and its neighbours.
NEIGHBOUR_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def neighbour_cells(cell: Column | str) -> Column:
    """Array of the 27 cubes around (and including) ``cell``."""
    cell = _col(cell)
    return F.array(*[
        F.struct((cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"),
                 (cell["cz"] + dz).alias("cz"))
        for dx, dy, dz in NEIGHBOUR_OFFSETS])


def linspace(lo: float, hi: float, n: int) -> list[float]:
    """``n`` evenly spaced values from ``lo`` to ``hi`` inclusive."""
    if n == 1:
        return [float(lo)]
    step = (hi - lo) / (n - 1)
    values = [lo + i * step for i in range(n)]
    values[-1] = float(hi)
    return values


def class_of(value: Column | str, endpoints: list[float]) -> Column:
    """Number of endpoints strictly below ``value`` (a right-closed class index)."""
    ends = F.array(*[F.lit(float(e)) for e in endpoints])
    v = _col(value)
    return F.size(F.filter(ends, lambda e: e < v)).cast("int")
