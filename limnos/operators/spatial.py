"""Spatial operators on a sphere, as equi joins on buckets plus exact tests.

Geometry layers arrive as vertex tables (feature_id, part, ring, seq, lon, lat) in
WGS84 degrees; edges between consecutive vertices are great-circle arcs. Spark has
no spatial predicates, so each join buckets edges by longitude/latitude cells,
equi joins points to the buckets they fall in, and applies the exact spherical
test to the candidate pairs only. Layers must not contain a pole or cross the
180th meridian.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnos import settings
from limnos.functions import grid as G
from limnos.functions import sphere as S
from limnos.session import materialize

# Bucket size in degrees for the ray-casting (containment) join.
CONTAINMENT_BUCKET_DEG = 0.25
# Points closer than this to a polygon boundary count as on it, in metres.
BOUNDARY_TOLERANCE_M = 1e-3


# --------------------------------------------------------------------------- layers


def area_polygons(vertices: DataFrame, attributes: Sequence[str] = ("lake_w_state",)) -> DataFrame:
    """One polygon per (feature_id, part): the outline ring and the holes, each in seq order."""
    pt = F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat"))
    rings = vertices.groupBy("feature_id", "part", "ring").agg(
        F.array_sort(F.collect_list(F.struct(F.col("seq"), pt.alias("pt")))).alias("_v"),
        *[F.first(a, ignorenulls=True).alias(a) for a in attributes],
    )
    rings = rings.withColumn("_ring", F.transform("_v", lambda v: v["pt"]))
    return rings.groupBy("feature_id", "part").agg(
        *[F.first(a, ignorenulls=True).alias(a) for a in attributes],
        F.first(F.when(F.col("ring") == 0, F.col("_ring")), ignorenulls=True).alias("outline"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("ring") != 0, F.struct("ring", "_ring")))),
            lambda r: r["_ring"],
        ).alias("holes"),
    )


def polygon_edges(vertices: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Edges of every ring, closing a ring whose last vertex does not repeat its first.

    Columns: feature_id, part, ring, lon1, lat1, lon2, lat2 and the attributes.
    """
    ring = Window.partitionBy("feature_id", "part", "ring").orderBy("seq")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pt = F.struct("lon", "lat")
    edges = vertices.select(
        "feature_id",
        "part",
        "ring",
        *attributes,
        F.col("lon").alias("lon1"),
        F.col("lat").alias("lat1"),
        F.coalesce(F.lead(pt).over(ring), F.first(pt).over(whole)).alias("_b"),
    )
    edges = edges.select(
        "*", F.col("_b.lon").alias("lon2"), F.col("_b.lat").alias("lat2")
    ).drop("_b")
    return edges.where(~((F.col("lon1") == F.col("lon2")) & (F.col("lat1") == F.col("lat2"))))


def polyline_edges(vertices: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Segments between consecutive vertices of each (feature_id, part) line."""
    line = Window.partitionBy("feature_id", "part").orderBy("seq")
    nxt = F.lead(F.struct("lon", "lat")).over(line)
    edges = vertices.select(
        "feature_id",
        "part",
        *attributes,
        F.col("lon").alias("lon1"),
        F.col("lat").alias("lat1"),
        nxt.alias("_b"),
    ).where(F.col("_b").isNotNull())
    return edges.select("*", F.col("_b.lon").alias("lon2"), F.col("_b.lat").alias("lat2")).drop("_b")


def _bulge_deg(lon1: Column, lon2: Column) -> Column:
    """Upper bound on how far a great-circle arc strays in latitude from its end points."""
    dl = F.radians(F.abs(lon2 - lon1))
    return F.degrees(dl * dl / 4.0) + 1e-9


# --------------------------------------------------------------------------- containment


def _containment_buckets(edges: DataFrame, bucket: float) -> DataFrame:
    """Replicate each edge to the (strip, band) buckets of points whose northward ray may cross it."""
    part_floor = edges.groupBy("feature_id", "part").agg(
        F.least(F.min("lat1"), F.min("lat2")).alias("_ymin")
    )
    e = edges.join(part_floor, ["feature_id", "part"])
    bulge = _bulge_deg(F.col("lon1"), F.col("lon2"))
    lo_lon = F.least("lon1", "lon2")
    hi_lon = F.greatest("lon1", "lon2")
    top = F.greatest("lat1", "lat2") + bulge
    e = e.where(F.col("lon1") != F.col("lon2"))
    e = e.withColumn("_strip", F.explode(F.sequence(F.floor(lo_lon / bucket), F.floor(hi_lon / bucket))))
    e = e.withColumn(
        "_band", F.explode(F.sequence(F.floor((F.col("_ymin") - bulge) / bucket), F.floor(top / bucket)))
    )
    return e.drop("_ymin")


def points_in_polygons(points: DataFrame, edges: DataFrame, bucket: float = CONTAINMENT_BUCKET_DEG) -> DataFrame:
    """(lon, lat, feature_id, part) for every distinct point strictly inside a polygon part.

    A ray cast northward from the point crosses the part's edges (outline and
    holes) an odd number of times exactly when the point is inside the outline and
    outside every hole.
    """
    buckets = _containment_buckets(edges, bucket)
    pts = points.select("lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    pts = pts.withColumns({"_strip": F.floor(F.col("lon") / bucket), "_band": F.floor(F.col("lat") / bucket)})
    p, e = pts.alias("p"), buckets.alias("e")
    cond = (
        (F.col("p._strip") == F.col("e._strip"))
        & (F.col("p._band") == F.col("e._band"))
        & S.crosses_north(F.col("p.lon"), F.col("p.lat"), F.col("e.lon1"), F.col("e.lat1"), F.col("e.lon2"), F.col("e.lat2"))
    )
    hits = p.join(e, cond, "inner").groupBy(
        F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"), F.col("e.feature_id").alias("feature_id"), F.col("e.part").alias("part")
    ).agg(F.count(F.lit(1)).alias("_crossings"))
    return hits.where(F.col("_crossings") % 2 == 1).drop("_crossings")


# --------------------------------------------------------------------------- distance


def _distance_buckets(edges: DataFrame, radius_m: float, cell: float, radius_earth: float) -> DataFrame:
    """Replicate each edge to the cells its bounds, padded by the radius, overlap."""
    pad_lat = S.metres_to_degrees(radius_m, radius_earth)
    bulge = _bulge_deg(F.col("lon1"), F.col("lon2"))
    lat_lo = F.least("lat1", "lat2") - pad_lat - bulge
    lat_hi = F.greatest("lat1", "lat2") + pad_lat + bulge
    widest = F.least(F.greatest(F.abs(lat_lo), F.abs(lat_hi)), F.lit(89.0))
    pad_lon = F.lit(pad_lat) / F.cos(F.radians(widest))
    lon_lo = F.least("lon1", "lon2") - pad_lon
    lon_hi = F.greatest("lon1", "lon2") + pad_lon
    e = edges.withColumns(S.arc_columns("e_", F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2")))
    e = e.withColumns(S.normal_columns("e_"))
    e = e.withColumn("_cx", F.explode(F.sequence(F.floor(lon_lo / cell), F.floor(lon_hi / cell))))
    e = e.withColumn("_cy", F.explode(F.sequence(F.floor(lat_lo / cell), F.floor(lat_hi / cell))))
    return e


def _cell_size(radius_m: float, radius_earth: float) -> float:
    return max(0.05, 4.0 * S.metres_to_degrees(radius_m, radius_earth))


def _edges_within(points: DataFrame, edges: DataFrame, radius_m: float, keys: Sequence[str], radius_earth: float) -> DataFrame:
    """(lon, lat, *keys, distance_m) of every distinct point and each edge within radius_m of it."""
    cell = _cell_size(radius_m, radius_earth)
    buckets = _distance_buckets(edges, radius_m, cell, radius_earth)
    pts = points.select("lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    px, py, pz = S.unit_vector(F.col("lon"), F.col("lat"))
    pts = pts.withColumns(
        {"_cx": F.floor(F.col("lon") / cell), "_cy": F.floor(F.col("lat") / cell), "_px": px, "_py": py, "_pz": pz}
    )
    p, e = pts.alias("p"), buckets.alias("e")
    dist = S.point_arc_distance(F.col("p._px"), F.col("p._py"), F.col("p._pz"), "e.e_", radius_earth)
    cond = (F.col("p._cx") == F.col("e._cx")) & (F.col("p._cy") == F.col("e._cy")) & (dist <= radius_m)
    return p.join(e, cond, "inner").select(
        F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"), *[F.col(f"e.{k}").alias(k) for k in keys], dist.alias("distance_m")
    )


def points_near_edges(
    points: DataFrame,
    edges: DataFrame,
    radius_m: float,
    keys: Sequence[str] = ("feature_id",),
    radius_earth: float = settings.EARTH_RADIUS_M,
) -> DataFrame:
    """Distinct (lon, lat, *keys) where a point lies within radius_m of an edge's arc."""
    return _edges_within(points, edges, radius_m, keys, radius_earth).drop("distance_m").distinct()


def nearest_lines(
    points: DataFrame,
    vertices: DataFrame,
    tolerance_m: float = 1.0,
    first_radius_m: float = 1000.0,
    radius_earth: float = settings.EARTH_RADIUS_M,
) -> DataFrame:
    """The nearest stream line of each distinct point, however far: (lon, lat, comid, stream_order, distance_m).

    `distance_m` is the least distance to any line. Lines up to tolerance_m farther count
    as equally near; of these the highest stream order wins, NULL lowest, then the lowest
    comid. Points are searched within a radius that grows eightfold for those that found
    nothing, so most points meet only the edges around them. Points without coordinates are
    left out; without any line, the line's columns are NULL.
    """
    line = ("comid", "stream_order")
    edges = materialize(polyline_edges(vertices, line), "stream-edges")
    left = materialize(points.select("lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct(), "stream-points")
    here, found, radius = Window.partitionBy("lon", "lat"), [], first_radius_m
    while radius < 8 * math.pi * radius_earth and not left.isEmpty():
        lines = _edges_within(left, edges, radius + tolerance_m, line, radius_earth).groupBy("lon", "lat", *line).agg(F.min("distance_m").alias("_line_m"))
        lines = lines.withColumn("distance_m", F.min("_line_m").over(here)).where(
            (F.col("distance_m") <= radius) & (F.col("_line_m") <= F.col("distance_m") + tolerance_m)
        )
        order = F.struct(F.col("stream_order").isNotNull(), "stream_order", -F.col("comid"))
        best = lines.groupBy("lon", "lat").agg(*[F.max_by(c, order).alias(c) for c in line], F.first("distance_m").alias("distance_m"))
        found.append(materialize(best, "nearest-lines"))
        left = materialize(left.join(found[-1], ["lon", "lat"], "left_anti"), "stream-points")
        radius *= 8
    nothing = left.select("lon", "lat", *[F.lit(None).cast(t).alias(c) for c, t in (("comid", "long"), ("stream_order", "int"), ("distance_m", "double"))])
    return reduce(DataFrame.union, [*found, nothing])


def points_in_or_near_polygons(
    points: DataFrame,
    vertices: DataFrame,
    buffer_m: float = 0.0,
    radius_earth: float = settings.EARTH_RADIUS_M,
) -> DataFrame:
    """Distinct (lon, lat, feature_id): points inside or on a polygon (holes excluded) or within buffer_m of its boundary."""
    edges = polygon_edges(vertices)
    inside = points_in_polygons(points, edges).select("lon", "lat", "feature_id")
    near = points_near_edges(points, edges, max(buffer_m, BOUNDARY_TOLERANCE_M), ("feature_id",), radius_earth)
    return inside.unionByName(near).distinct()


def points_near_lines(
    points: DataFrame, vertices: DataFrame, radius_m: float, radius_earth: float = settings.EARTH_RADIUS_M
) -> DataFrame:
    """Distinct (lon, lat, feature_id) of points within radius_m of a polyline."""
    return points_near_edges(points, polyline_edges(vertices), radius_m, ("feature_id",), radius_earth)


def keep_points_in_area(
    df: DataFrame, vertices: DataFrame, buffer_m: float = 0.0, radius_earth: float = settings.EARTH_RADIUS_M
) -> DataFrame:
    """Rows of df whose (lon, lat) lies in, on or within buffer_m of any polygon; repeats kept.

    The spatial test runs once per distinct point; rows are then kept by an equi
    semi join on the coordinates.
    """
    pts = df.select("lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    hits = points_in_or_near_polygons(pts, vertices, buffer_m, radius_earth).select("lon", "lat").distinct()
    return df.join(hits, ["lon", "lat"], "left_semi").select(*[F.col(f"`{c}`") for c in df.columns])


# --------------------------------------------------------------------------- grid


def global_grid(spark: SparkSession, cell: tuple[float, float] = settings.GRID_CELL) -> DataFrame:
    """Cells tiling the globe from (-180, -90), west to east then northward, ids from 1."""
    width, height = cell
    nx, ny = G.grid_shape(width, height)
    idx = spark.range(nx * ny)
    col = F.col("id") % nx
    row = F.floor(F.col("id") / nx)
    return idx.select(
        (F.col("id") + 1).cast("string").alias("grid_id"),
        (col * width - 180.0).alias("xmin"),
        (row * height - 90.0).alias("ymin"),
        (col * width - 180.0 + width).alias("xmax"),
        (row * height - 90.0 + height).alias("ymax"),
    )


def sites_per_cell(grid: DataFrame, sites: DataFrame, cell: tuple[float, float] = settings.GRID_CELL) -> DataFrame:
    """Every cell of the grid with the number of distinct sites in it (n_sites).

    A cell holds its west and south border; longitude 180 and latitude 90 belong to the
    last column and row. Sites without coordinates or outside the globe count nowhere.
    """
    known = sites.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    counts = known.groupBy(G.cell_id(F.col("lon"), F.col("lat"), *cell).alias("grid_id")).agg(F.count_distinct("site_id").alias("n_sites"))
    return grid.join(counts, "grid_id", "left").fillna(0, ["n_sites"])


def _cell_bounds(col: Column, row: Column, width: float, height: float, nx: int) -> dict[str, Column]:
    return {
        "grid_id": (row * nx + col + 1).cast("string"),
        "xmin": col * width - 180.0,
        "ymin": row * height - 90.0,
        "xmax": col * width - 180.0 + width,
        "ymax": row * height - 90.0 + height,
    }


def _segment_hits_box(x1: Column, y1: Column, x2: Column, y2: Column, xmin, ymin, xmax, ymax) -> Column:
    """Closed test: does the straight segment meet the box (Liang-Barsky clipping)?"""

    def axis(a1: Column, a2: Column, lo: Column, hi: Column) -> tuple[Column, Column]:
        d = a2 - a1
        inside = (a1 >= lo) & (a1 <= hi)
        t_lo = F.when(d != 0, F.least((lo - a1) / d, (hi - a1) / d)).when(inside, F.lit(0.0)).otherwise(F.lit(2.0))
        t_hi = F.when(d != 0, F.greatest((lo - a1) / d, (hi - a1) / d)).when(inside, F.lit(1.0)).otherwise(F.lit(-1.0))
        return t_lo, t_hi

    tx_lo, tx_hi = axis(x1, x2, xmin, xmax)
    ty_lo, ty_hi = axis(y1, y2, ymin, ymax)
    return F.greatest(F.lit(0.0), tx_lo, ty_lo) <= F.least(F.lit(1.0), tx_hi, ty_hi)


def _cells_near_edges(edges: DataFrame, buffer_m: float, cell: tuple[float, float]) -> DataFrame:
    """(_col, _row) of cells whose outline comes within buffer_m of an edge without crossing it.

    Two arcs that do not cross are nearest at an end of one of them, so it is enough to
    measure polygon vertices against cell sides and cell corners against polygon edges.
    """
    width, height = cell
    nx, ny = G.grid_shape(width, height)
    pad = S.metres_to_degrees(buffer_m, settings.EARTH_RADIUS_M)
    pad_lon = F.lit(pad) / F.cos(F.radians(F.least(F.abs("lat1") + pad, F.lit(89.0))))
    # Every vertex starts an edge. An edge longer than a cell is covered by the cells along it.
    cols = F.sequence(F.floor((F.least("lon1", "lon2") - pad_lon + 180.0) / width), F.floor((F.greatest("lon1", "lon2") + pad_lon + 180.0) / width))
    rows = F.sequence(F.floor((F.least("lat1", "lat2") - pad + 90.0) / height), F.floor((F.greatest("lat1", "lat2") + pad + 90.0) / height))
    cells = edges.select(F.explode(cols).alias("_col"), rows.alias("_rows")).select("_col", F.explode("_rows").alias("_row"))
    cells = cells.where(F.col("_col").between(0, nx - 1) & F.col("_row").between(0, ny - 1)).distinct()
    west, south = F.col("_col") * width - 180.0, F.col("_row") * height - 90.0
    corners = [(west, south), (west + width, south), (west + width, south + height), (west, south + height)]
    sides = F.array(*[
        F.struct(a[0].alias("lon1"), a[1].alias("lat1"), b[0].alias("lon2"), b[1].alias("lat2")) for a, b in zip(corners, corners[1:] + corners[:1])
    ])
    outline = cells.select("_col", "_row", F.inline(sides))
    vertices = edges.select(F.col("lon1").alias("lon"), F.col("lat1").alias("lat"))
    by_side = points_near_edges(vertices, outline, buffer_m, ("_col", "_row")).select("_col", "_row")
    starts = outline.select("_col", "_row", F.col("lon1").alias("lon"), F.col("lat1").alias("lat"))
    near = points_near_edges(starts, edges, buffer_m).select("lon", "lat").distinct()
    return by_side.union(starts.join(near, ["lon", "lat"], "left_semi").select("_col", "_row"))


def cells_in_area(vertices: DataFrame, cell: tuple[float, float] = settings.GRID_CELL, buffer_m: float = 0.0) -> DataFrame:
    """Grid cells whose closed box meets any polygon part (holes excluded from the polygon) or lies within buffer_m of one.

    A cell meets a polygon when the polygon boundary passes through it, or when
    the whole cell lies inside; a cell the boundary misses is inside exactly when
    its centre is.
    """
    width, height = cell
    nx, ny = G.grid_shape(width, height)
    edges = polygon_edges(vertices)

    def col_range(lo: Column, hi: Column) -> Column:
        first = F.greatest(F.ceil((lo + 180.0) / width) - 1, F.lit(0))
        last = F.least(F.floor((hi + 180.0) / width), F.lit(nx - 1))
        return F.sequence(first, F.greatest(first, last))

    def row_range(lo: Column, hi: Column) -> Column:
        first = F.greatest(F.ceil((lo + 90.0) / height) - 1, F.lit(0))
        last = F.least(F.floor((hi + 90.0) / height), F.lit(ny - 1))
        return F.sequence(first, F.greatest(first, last))

    touched = edges.withColumn("_col", F.explode(col_range(F.least("lon1", "lon2"), F.greatest("lon1", "lon2"))))
    touched = touched.withColumn("_row", F.explode(row_range(F.least("lat1", "lat2"), F.greatest("lat1", "lat2"))))
    touched = touched.withColumns(_cell_bounds(F.col("_col"), F.col("_row"), width, height, nx))
    touched = touched.where(
        _segment_hits_box(
            F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2"),
            F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"),
        )
    ).select("_col", "_row")

    boxes = vertices.groupBy("feature_id", "part").agg(
        F.min("lon").alias("x0"), F.max("lon").alias("x1"), F.min("lat").alias("y0"), F.max("lat").alias("y1")
    )
    candidates = boxes.withColumn("_col", F.explode(col_range(F.col("x0"), F.col("x1"))))
    candidates = candidates.withColumn("_row", F.explode(row_range(F.col("y0"), F.col("y1"))))
    centres = candidates.select("_col", "_row").distinct().withColumns(
        {
            "lon": F.col("_col") * width - 180.0 + width / 2.0,
            "lat": F.col("_row") * height - 90.0 + height / 2.0,
        }
    )
    inside = points_in_polygons(centres.select("lon", "lat"), edges).select("lon", "lat").distinct()
    inner = centres.join(inside, ["lon", "lat"], "left_semi").select("_col", "_row")

    cells = touched.unionByName(inner)
    if buffer_m > 0:
        cells = cells.unionByName(_cells_near_edges(edges, buffer_m, cell))
    cells = cells.distinct()
    return cells.select(*[e.alias(n) for n, e in _cell_bounds(F.col("_col"), F.col("_row"), width, height, nx).items()])


# --------------------------------------------------------------------------- layers: lines and extents


def dissolve_flowlines(vertices: DataFrame) -> DataFrame:
    """Stream lines merged per (comid, stream_order), NULL order its own group.

    Each member polyline keeps its vertices in seq order; members are ordered by
    feature_id then part. The union keeps the members' point sets as they are.
    """
    pt = F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat"))
    lines = vertices.groupBy("comid", "stream_order", "feature_id", "part").agg(
        F.array_sort(F.collect_list(F.struct(F.col("seq"), pt.alias("pt")))).alias("_v")
    )
    lines = lines.withColumn("_line", F.transform("_v", lambda v: v["pt"]))
    return lines.groupBy("comid", "stream_order").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("feature_id", "part", "_line"))), lambda m: m["_line"]).alias(
            "lines"
        ),
        F.sum(F.size("_line")).cast("long").alias("n_vertices"),
    )


def layer_extent(layers: dict[str, DataFrame]) -> DataFrame:
    """Bounding box of each layer (feature_id NULL) and of each of its features."""
    stacked = None
    for name, df in layers.items():
        part = df.select(F.lit(name).alias("layer"), "feature_id", "lon", "lat")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupingSets([["layer"], ["layer", "feature_id"]], "layer", "feature_id").agg(
        F.min("lon").alias("xmin"), F.min("lat").alias("ymin"), F.max("lon").alias("xmax"), F.max("lat").alias("ymax")
    )


def site_bbox(plan: DataFrame, pad_deg: float = settings.BBOX_PAD_DEG, key: str = "download_grp") -> DataFrame:
    """Padded box around the sites of each batch, in degrees."""
    return plan.groupBy(key).agg(
        (F.min("lon") - pad_deg).alias("xmin"),
        (F.min("lat") - pad_deg).alias("ymin"),
        (F.max("lon") + pad_deg).alias("xmax"),
        (F.max("lat") + pad_deg).alias("ymax"),
    )


__all__ = [
    "area_polygons",
    "polygon_edges",
    "polyline_edges",
    "points_in_polygons",
    "points_near_edges",
    "points_in_or_near_polygons",
    "points_near_lines",
    "keep_points_in_area",
    "global_grid",
    "cells_in_area",
    "dissolve_flowlines",
    "layer_extent",
    "site_bbox",
]
