"""Spatial operators: radius self-join, point-in-polygon county lookup, map classes.

Spark has no spatial join, and a bare distance predicate plans as a nested
loop over all pairs.  Both joins here are equi-joins on a grid key followed
by an exact test, so the work grows with the number of true candidates:

* radius join: points are bucketed into Earth-centred cubes one radius wide;
  one side is expanded to the 27 surrounding cubes and joined on the cube,
  then filtered by the haversine distance;
* county lookup: each county is covered by grid cells, smaller ones along its
  boundary; a point in an inner cell has its county at once, and only points in
  a small cell on a boundary are tested against edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.geo import class_of, cube_cell, haversine_miles, linspace, neighbour_cells


def pair_distances(pairs: DataFrame, lat_a: str = "latitude_a", lon_a: str = "longitude_a",
                   lat_b: str = "latitude_b", lon_b: str = "longitude_b") -> DataFrame:
    """Add great-circle ``miles`` between two points of each row."""
    return pairs.withColumn("miles", haversine_miles(lat_a, lon_a, lat_b, lon_b))


def located(points: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows with usable coordinates (both present, neither NaN)."""
    return points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()
                        & ~F.isnan(lat) & ~F.isnan(lon))


def radius_candidates(points: DataFrame, miles: float, id_col: str = "business_id",
                      carry: list[str] | None = None, same: list[str] | None = None) -> DataFrame:
    """Ordered pairs ``(id_a, id_b)`` within ``miles``, self pairs included.

    ``carry`` columns of both sides come along as ``<name>_a`` and ``<name>_b``;
    ``same`` columns must be equal on both sides and join along with the cube
    (for example a chain name).  Points missing a coordinate are in no pair.
    """
    carry = carry or []
    same = same or []
    pts = located(points).select(id_col, "latitude", "longitude", *carry, *same).withColumn(
        "_cell", cube_cell("latitude", "longitude", miles))
    a = pts.select(
        F.col(id_col).alias(f"{id_col}_a"), F.col("latitude").alias("latitude_a"),
        F.col("longitude").alias("longitude_a"), *[F.col(c).alias(f"{c}_a") for c in carry],
        *same,
        F.col("_cell.cx").alias("cx"), F.col("_cell.cy").alias("cy"), F.col("_cell.cz").alias("cz"))
    b = pts.select(
        F.col(id_col).alias(f"{id_col}_b"), F.col("latitude").alias("latitude_b"),
        F.col("longitude").alias("longitude_b"), *[F.col(c).alias(f"{c}_b") for c in carry],
        *same, F.explode(neighbour_cells("_cell")).alias("_n")).select(
        "*", F.col("_n.cx").alias("cx"), F.col("_n.cy").alias("cy"),
        F.col("_n.cz").alias("cz")).drop("_n")
    joined = a.join(b, ["cx", "cy", "cz", *same]).drop("cx", "cy", "cz")
    with_d = pair_distances(joined)
    return with_d.where(F.col("miles") <= F.lit(float(miles)))


def radius_pairs(points: DataFrame, miles: float = 1.0, id_col: str = "business_id") -> DataFrame:
    """All ordered pairs within ``miles`` with their distance (self pairs included)."""
    pairs = radius_candidates(points, miles, id_col)
    return pairs.select(f"{id_col}_a", f"{id_col}_b", "miles")


# --- county lookup -------------------------------------------------------

# Cells on a boundary are cut into so many parts each way.
CELL_PARTS = 4

# Degrees by which boundaries are widened, so that rounding can't put a point on the wrong side.
_MARGIN = 1e-9


def _touched_cells(edges: DataFrame, size: float) -> DataFrame:
    """``fips, x, y`` of the cells of ``size`` degrees that a county's edges run through."""
    g = F.lit(size)
    low, high = F.least("lat1", "lat2"), F.greatest("lat1", "lat2")
    rows = edges.select("*", F.explode(F.sequence(F.floor((low - _MARGIN) / g), F.floor((high + _MARGIN) / g))).alias("y"))

    def longitude_at(lat):  # where the edge has this latitude
        along = F.try_divide(lat - F.col("lat1"), F.col("lat2") - F.col("lat1"))
        return F.col("lon1") + along * (F.col("lon2") - F.col("lon1"))

    # The part of the edge within the row; a level edge lies there in whole.
    ends = [longitude_at(F.greatest(low, F.col("y") * g - _MARGIN)), longitude_at(F.least(high, (F.col("y") + 1) * g + _MARGIN))]
    level = F.col("lat1") == F.col("lat2")
    west = F.when(level, F.least("lon1", "lon2")).otherwise(F.least(*ends))
    east = F.when(level, F.greatest("lon1", "lon2")).otherwise(F.greatest(*ends))
    columns = F.sequence(F.floor((west - 2 * _MARGIN) / g), F.floor((east + 2 * _MARGIN) / g))
    return rows.select("fips", F.explode(columns).alias("x"), "y").distinct()


def _crossed(lon, lat):
    """Whether a ray from the point to the east crosses the edge."""
    return ((F.col("lat1") > lat) != (F.col("lat2") > lat)) & (
        lon < F.col("lon1") + (lat - F.col("lat1")) * (F.col("lon2") - F.col("lon1")) / (F.col("lat2") - F.col("lat1")))


def edge_bands(county_edge: DataFrame, cell_deg: float) -> DataFrame:
    """``fips, gy`` and the edge, for every row of cells that it spans; level edges are never crossed and left out."""
    g = F.lit(float(cell_deg))
    edges = county_edge.where("lat1 != lat2").select("fips", "lon1", "lat1", "lon2", "lat2").distinct()
    return edges.select("*", F.explode(F.sequence(F.floor(F.least("lat1", "lat2") / g),
                                                  F.floor(F.greatest("lat1", "lat2") / g))).alias("gy"))


def county_cover(county_edge: DataFrame, cell_deg: float = 0.25) -> DataFrame:
    """Cells that cover every county: ``fips, gx, gy, fx, fy, inner``.

    A cell that no edge runs through is wholly inside (``inner``) or left out.
    The others are cut into smaller cells (``fx, fy``, NULL for whole ones) and
    these judged alike; only the small ones on the boundary are not ``inner``.
    The table grows with the boundaries, not with the points.
    """
    edges = county_edge.select("fips", "lon1", "lat1", "lon2", "lat2").distinct()
    g, part = float(cell_deg), float(cell_deg) / CELL_PARTS
    box = edges.groupBy("fips").agg(
        F.min(F.least("lon1", "lon2")).alias("x0"), F.max(F.greatest("lon1", "lon2")).alias("x1"),
        F.min(F.least("lat1", "lat2")).alias("y0"), F.max(F.greatest("lat1", "lat2")).alias("y1"))
    cells = box.select("fips", F.explode(F.sequence(F.floor(F.col("x0") / g), F.floor(F.col("x1") / g))).alias("x"),
                       F.sequence(F.floor(F.col("y0") / g), F.floor(F.col("y1") / g)).alias("ys")).select(
        "fips", "x", F.explode("ys").alias("y"))
    border = _touched_cells(edges, g)
    whole = cells.join(border, ["fips", "x", "y"], "left_anti").select(
        "fips", F.col("x").alias("gx"), F.col("y").alias("gy"), F.lit(None).cast("bigint").alias("fx"),
        F.lit(None).cast("bigint").alias("fy"), ((F.col("x") + 0.5) * g).alias("lon"), ((F.col("y") + 0.5) * g).alias("lat"))
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(CELL_PARTS) for j in range(CELL_PARTS)])
    parts = border.select("fips", F.col("x").alias("gx"), F.col("y").alias("gy"), F.explode(steps).alias("step")).select(
        "fips", "gx", "gy", (F.col("gx") * CELL_PARTS + F.col("step.i")).alias("x"), (F.col("gy") * CELL_PARTS + F.col("step.j")).alias("y"))
    on_border = _touched_cells(edges, part).withColumn("on_border", F.lit(True))
    parts = parts.join(on_border, ["fips", "x", "y"], "left").select(
        "fips", "gx", "gy", F.col("x").alias("fx"), F.col("y").alias("fy"), ((F.col("x") + 0.5) * part).alias("lon"),
        ((F.col("y") + 0.5) * part).alias("lat"), "on_border")
    # The middle of an untouched cell stands for all of it.
    middles = whole.unionByName(parts.where("on_border is null").drop("on_border"))
    inner = middles.join(edge_bands(county_edge, g), ["fips", "gy"]).where(_crossed(F.col("lon"), F.col("lat"))).groupBy(
        "fips", "gx", "gy", "fx", "fy").count().where("count % 2 = 1")
    columns = ["fips", "gx", "gy", "fx", "fy"]
    return inner.select(*columns, F.lit(True).alias("inner")).unionByName(
        parts.where("on_border").select(*columns, F.lit(False).alias("inner")))


def assign_county(points: DataFrame, county_edge: DataFrame, id_col: str = "business_id",
                  cell_deg: float = 0.25, none: str = "0") -> DataFrame:
    """Add the county code ``fips`` to every point.

    ``points`` has one row per ``id_col`` with ``latitude`` and ``longitude``;
    every input row comes back with its other columns and ``fips``.  Holes and
    islands count as such.  The smallest code wins an overlap; a point in no
    county, or with a missing coordinate, gets ``none``.  Polygons crossing the
    antimeridian must be split by the caller.

    Most points lie in an inner cell of :func:`county_cover` and need no edge.
    Those near a boundary meet the county's edges in their row of cells: an odd
    number of crossings means inside.  One aggregation per point keeps the codes
    (a list bounded by the boundary's complexity) and picks the smallest.
    """
    cover = county_cover(county_edge, cell_deg).select(*[F.col(c).alias(f"_{c}") for c in ("fips", "gx", "gy", "fx", "fy", "inner")])
    bands = edge_bands(county_edge, cell_deg).select(
        F.col("fips").alias("_efips"), F.col("gy").alias("_egy"), "lon1", "lat1", "lon2", "lat2")
    keep = points.columns
    x, y = F.col("longitude"), F.col("latitude")
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    part = float(cell_deg) / CELL_PARTS
    places = {"_px": F.floor(x / float(cell_deg)), "_py": F.floor(y / float(cell_deg)), "_pfx": F.floor(x / part), "_pfy": F.floor(y / part)}
    pts = points.withColumns({name: F.when(ok, place) for name, place in places.items()})
    near = pts.join(cover, F.expr("_px = _gx and _py = _gy and (_fx is null or _fx = _pfx and _fy = _pfy)"), "left")
    crossed = near.join(bands, (F.col("_fips") == F.col("_efips")) & (F.col("_gy") == F.col("_egy")) & ~F.col("_inner")
                        & _crossed(x, y), "left")
    per_point = crossed.groupBy(*keep).agg(F.collect_list(F.when(F.col("_inner"), F.col("_fips")).otherwise(F.col("_efips"))).alias("_hits"))
    odd = F.filter(F.array_distinct("_hits"),
                   lambda f: F.size(F.filter("_hits", lambda h: h == f)) % 2 == 1)
    return per_point.select(*keep, F.coalesce(F.array_min(odd), F.lit(none)).alias("fips"))


def totals_by_county(counts: DataFrame, points: DataFrame, county_edge: DataFrame,
                     id_col: str = "business_id") -> DataFrame:
    """Sum ``count`` of each located id by county: ``fips, count``.

    ``counts`` is ``id_col, count`` (already aggregated, so only one row per
    id is geocoded); ids missing from ``points`` are dropped.
    """
    located_counts = counts.join(points.select(id_col, "latitude", "longitude"), id_col)
    coded = assign_county(located_counts, county_edge, id_col)
    return coded.groupBy("fips").agg(F.sum("count").cast("bigint").alias("count"))


def choropleth_classes(totals: DataFrame, lo: float = 1.0, hi: float = 12.0,
                       classes: int = 17, value: str = "count") -> DataFrame:
    """Colour class per row: the number of the ``classes - 1`` endpoints below the value.

    Endpoints are evenly spaced from ``lo`` to ``hi``; classes are closed on
    the right, so ``lo`` is class 0 and anything above ``hi`` the top class.
    """
    ends = linspace(lo, hi, classes - 1)
    return totals.withColumn("class", class_of(value, ends))
