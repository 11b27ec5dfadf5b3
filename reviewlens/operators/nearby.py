"""Sums over all points within a radius, without comparing every pair of near points.

Points lie in cubes, and each cube knows its totals.  If all points of one cube
are near all points of another, the first ones get the second one's totals at
once; if none are, nothing happens.  Only pairs of cubes on the edge of the
radius are looked at closer: small ones point by point, others by their eight
sub-cubes in the next round.  In a town with n points within a mile of each
other the comparisons grow like n to the power 1.5, not like its square, and
any number of points at one place counts as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.geo import (
    EARTH_RADIUS_M, METRES_PER_MILE, cube_edge_m, ecef, haversine_miles, neighbour_cells)
from reviewlens.operators.geo import located
from reviewlens.session import cut_lineage

# How totals of different cubes are put together.
MERGE = {"sum": F.sum, "min": F.min, "max": F.max}

# Pairs of cubes with at most so many pairs of points are compared point by point.
SMALL = 4096

# Sub-cubes of the last round are less than a millimetre wide.
LAST_ROUND = 22

# Metres within which rounding could matter; such pairs are looked at closer.
_MARGIN = 1e-3

_AXES = ("x", "y", "z")


def _in_cubes(points: DataFrame, edge: float) -> DataFrame:
    return points.withColumns({f"c{a}": F.floor(F.col(a) / F.lit(edge)) for a in _AXES})


def _cubes(points: DataFrame, edge: float, same: Sequence[str], merge: dict[str, Column]) -> DataFrame:
    """Number of points, bounds and totals of every cube."""
    bounds = {f"{end}{a}": f(a) for end, f in (("lo", F.min), ("hi", F.max)) for a in _AXES}
    found = {"size": F.count(F.lit(1)), "at": F.min(F.struct("latitude", "longitude")), **bounds, **merge}
    return _in_cubes(points, edge).groupBy(*same, "cx", "cy", "cz").agg(*[c.alias(name) for name, c in found.items()])


def _as(cubes: DataFrame, side: str, same: Sequence[str], names: Sequence[str] = ()) -> DataFrame:
    """The columns of one side of a pair, but for ``same``, in a struct beside its cube."""
    rest = [c for c in cubes.columns if c not in same]
    return cubes.select(*same, F.struct(*[c for c in rest if not c.startswith("_")]).alias(side), *names)


def _judged(pairs: DataFrame, miles: float) -> DataFrame:
    """Add whether all points of both cubes are near each other (``inside``); drop pairs of which none are."""
    near = far = F.lit(0.0)
    for a in _AXES:
        down, up = F.col(f"a.lo{a}") - F.col(f"b.hi{a}"), F.col(f"b.lo{a}") - F.col(f"a.hi{a}")
        near += F.pow(F.greatest(F.lit(0.0), down, up), 2)
        far += F.pow(F.greatest(-down, -up), 2)
    reach = 2 * EARTH_RADIUS_M * sin(miles * METRES_PER_MILE / (2 * EARTH_RADIUS_M))  # in a straight line
    places = reduce(Column.__and__, [F.col(f"{s}.lo{a}") == F.col(f"{s}.hi{a}") for s in "ab" for a in _AXES])
    distance = haversine_miles("a.at.latitude", "a.at.longitude", "b.at.latitude", "b.at.longitude")
    judged = pairs.withColumn("inside", F.when(places, distance <= miles).when(F.sqrt(far) <= reach - _MARGIN, True)
                              .when(F.sqrt(near) > reach + _MARGIN, False))
    return judged.where("inside is null or inside")


def cube_pairs(points: DataFrame, miles: float, same: Sequence[str], merge: dict[str, Column]):
    """Yield for every round the cubes' edge, the pairs wholly inside the radius and those to compare point by point."""
    edge = cube_edge_m(miles)
    cubes, open_pairs = _cubes(points, edge, same, merge), None
    for level in range(LAST_ROUND):
        if open_pairs is None:
            around = cubes.withColumn("_near", F.explode(neighbour_cells(F.struct("cx", "cy", "cz"))))
            pairs = _as(cubes, "a", same, [F.struct("cx", "cy", "cz").alias("_near")]).join(
                _as(around, "b", same, ["_near"]), [*same, "_near"]).drop("_near")
        else:
            cubes = _cubes(points, edge, same, merge)
            parent = F.struct(*[F.shiftright(f"c{a}", 1).alias(f"c{a}") for a in _AXES])
            pairs = open_pairs.join(_as(cubes, "a", same, [parent.alias("in_a")]), [*same, "in_a"]).join(
                _as(cubes, "b", same, [parent.alias("in_b")]), [*same, "in_b"]).drop("in_a", "in_b")
        small = F.lit(level == LAST_ROUND - 1) | (F.col("a.size") * F.col("b.size") <= SMALL)
        pairs = cut_lineage(_judged(pairs, miles).withColumn("small", small))
        yield edge, pairs.where("inside"), pairs.where("inside is null and small")
        open_pairs = pairs.where("inside is null and not small").select(
            *same, *[F.struct(*[F.col(f"{s}.c{a}") for a in _AXES]).alias(f"in_{s}") for s in "ab"])
        if open_pairs.isEmpty():
            return
        edge /= 2


def radius_totals(points: DataFrame, miles: float, measures: dict[str, tuple[str, Column]], key: Sequence[str] = ("business_id",),
                  same: Sequence[str] = ()) -> DataFrame:
    """``key`` and the ``measures`` over all points within ``miles`` of each point, itself included.

    A measure is ``sum``, ``min`` or ``max`` and what it is taken of; NULL is
    skipped.  With ``same``, only points with equal values there count; these
    columns must belong to ``key``.  ``key`` is unique.  Points without
    coordinates have no row.
    """
    axes = dict(zip(_AXES, ecef("latitude", "longitude")))
    pts = located(points).select(*key, "latitude", "longitude", *[c.alias(a) for a, c in axes.items()],
                                 *[c.alias(f"m_{name}") for name, (_, c) in measures.items()])
    merge = {f"m_{name}": MERGE[kind](f"m_{name}") for name, (kind, _) in measures.items()}
    put_together = [c.alias(name) for name, c in merge.items()]

    found = []
    for edge, inside, single in cube_pairs(pts, miles, same, merge):
        own = _in_cubes(pts, edge)
        cube = F.struct("cx", "cy", "cz")
        totals = inside.select(*same, F.struct(*[F.col(f"a.c{a}") for a in _AXES]).alias("cube"), *[f"b.{m}" for m in merge]) \
            .groupBy(*same, "cube").agg(*put_together)
        found.append(own.select(*key, cube.alias("cube")).join(totals, [*same, "cube"]).select(*key, *merge))
        place = ["latitude", "longitude"]
        a = own.select(*key, F.struct(*place).alias("place_a"), cube.alias("cube_a"))
        b = own.select(*same, F.struct(*place).alias("place_b"), cube.alias("cube_b"), *merge)
        cubes = single.select(*same, *[F.struct(*[F.col(f"{s}.c{x}") for x in _AXES]).alias(f"cube_{s}") for s in "ab"])
        near = haversine_miles("place_a.latitude", "place_a.longitude", "place_b.latitude", "place_b.longitude") <= miles
        found.append(a.join(cubes, [*same, "cube_a"]).join(b, [*same, "cube_b"]).where(near).select(*key, *merge))
    return reduce(DataFrame.unionByName, found).groupBy(*key).agg(*put_together).withColumnsRenamed(
        {name: name[2:] for name in merge})
