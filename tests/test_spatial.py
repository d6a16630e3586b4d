"""Spatial joins against brute-force tests over every point and edge."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from limnos.operators import inventory, spatial

VERTS = "feature_id long, part int, ring int, seq int, lon double, lat double"


def _square(fid, x0, y0, size, ring=0, part=0):
    pts = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]
    return [(fid, part, ring, i, x, y) for i, (x, y) in enumerate(pts)]


def _ring_contains(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (x1 > x) != (x2 > x):
            yc = y1 + (x - x1) * (y2 - y1) / (x2 - x1)
            if yc > y:
                inside = not inside
    return inside


def test_points_in_polygons_with_hole_and_two_parts(spark):
    rows = _square(1, -120.0, 40.0, 1.0) + _square(1, -119.7, 40.3, 0.4, ring=1) + _square(1, -115.0, 38.0, 0.5, part=1)
    rows += _square(2, -119.5, 40.5, 1.0)
    verts = spark.createDataFrame(rows, VERTS)
    rng = random.Random(3)
    pts = [(round(rng.uniform(-121, -114), 4), round(rng.uniform(37.5, 42), 4)) for _ in range(600)]
    got = {
        (r.lon, r.lat, r.feature_id)
        for r in spatial.points_in_polygons(spark.createDataFrame(pts, "lon double, lat double"), spatial.polygon_edges(verts)).collect()
    }
    rings = {}
    for fid, part, ring, seq, x, y in rows:
        rings.setdefault((fid, part, ring), []).append((seq, x, y))
    want = set()
    for x, y in set(pts):
        for fid in (1, 2):
            for part in (0, 1):
                outline = rings.get((fid, part, 0))
                if not outline:
                    continue
                ring_pts = [(a, b) for _, a, b in sorted(outline)]
                holes = [[(a, b) for _, a, b in sorted(v)] for (f, p, r), v in rings.items() if f == fid and p == part and r > 0]
                # Square edges are nearly straight at this size; skip points within the arcs' bulge.
                near_edge = any(abs(y - b) < 0.01 for _, a, b in outline)
                if near_edge:
                    continue
                if _ring_contains(ring_pts, x, y) and not any(_ring_contains(h, x, y) for h in holes):
                    want.add((x, y, fid))
    skipped = {(x, y) for x, y in pts if any(abs(y - b) < 0.01 for *_, b in rows)}
    assert {g for g in got if (g[0], g[1]) not in skipped} == {w for w in want if (w[0], w[1]) not in skipped}


def _haversine(lon1, lat1, lon2, lat2, r=6_371_010.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(h))


def _segment_distance(x, y, a, b, steps=4000):
    """Distance from a point to a short segment, by sampling it densely."""
    return min(_haversine(x, y, a[0] + (b[0] - a[0]) * i / steps, a[1] + (b[1] - a[1]) * i / steps) for i in range(steps + 1))


def test_points_near_lines_against_all_pairs(spark):
    # A short bent line; every point is compared with every segment.
    line = [(10, 1, 0, 0, -120.0, 40.0), (10, 1, 0, 1, -119.99, 40.0), (10, 1, 0, 2, -119.99, 40.01)]
    verts = spark.createDataFrame(line, "feature_id long, comid long, part int, seq int, lon double, lat double")
    pts = [(-120.0, 40.001), (-120.0, 40.004), (-119.985, 40.005), (-119.99, 40.0125), (-119.99, 40.012),
           (-119.995, 39.999), (-120.01, 40.0), (-120.0025, 40.0)]
    got = {(r.lon, r.lat) for r in spatial.points_near_lines(spark.createDataFrame(pts, "lon double, lat double"), verts, 250.0).collect()}
    segments = [((a[4], a[5]), (b[4], b[5])) for a, b in zip(line, line[1:])]
    want = {(x, y) for x, y in pts if min(_segment_distance(x, y, a, b) for a, b in segments) <= 250.0}
    assert got == want
    # 0.002 deg north of the end is 222 m; 0.0025 deg is 278 m.
    assert (-119.99, 40.012) in got and (-119.99, 40.0125) not in got


def test_keep_points_in_area_keeps_repeats_and_boundary(spark):
    verts = spark.createDataFrame(_square(1, -120.0, 40.0, 1.0), VERTS)
    rows = [("a", -119.5, 40.5), ("a", -119.5, 40.5), ("b", -120.0, 40.5), ("c", -121.0, 40.5), ("d", None, None)]
    df = spark.createDataFrame(rows, "site_id string, lon double, lat double")
    kept = sorted(r.site_id for r in inventory.sites_in_area(df, verts).collect())
    assert kept == ["a", "a", "b"]


def test_cells_in_area_small_square(spark):
    # A square inside one 2-degree cell touches just that cell; one crossing a corner touches four.
    one = spark.createDataFrame(_square(1, -119.5, 40.5, 1.0), VERTS)
    assert [r.grid_id for r in spatial.cells_in_area(one).collect()] == [str(65 * 180 + 30 + 1)]
    four = spark.createDataFrame(_square(1, -120.5, 39.5, 1.0), VERTS)
    assert sorted(int(r.grid_id) for r in spatial.cells_in_area(four).collect()) == sorted(
        [64 * 180 + 29 + 1, 64 * 180 + 30 + 1, 65 * 180 + 29 + 1, 65 * 180 + 30 + 1]
    )
    # The square's east and north sides lie on cell borders; closed cells touching them count.
    big = spark.createDataFrame(_square(1, -125.0, 35.0, 7.0), VERTS)
    got = {int(r.grid_id) for r in spatial.cells_in_area(big).collect()}
    want = {row * 180 + col + 1 for col in range(27, 32) for row in range(62, 67)}
    assert got == want
    assert spatial.cells_in_area(big).where(F.col("xmin") >= F.col("xmax")).count() == 0


def test_cells_within_a_distance_of_the_area(spark):
    # A square one hundredth of a degree (about 850 m) west of the cell border at -112, and as far (1.1 km) below the one at 40.
    square = spark.createDataFrame(_square(1, -112.1, 39.9, 0.09), VERTS)
    corners = lambda metres: {(r.xmin, r.ymin) for r in spatial.cells_in_area(square, buffer_m=metres).collect()}
    assert corners(0) == corners(500) == {(-114.0, 38.0)}
    assert corners(1000) == {(-114.0, 38.0), (-112.0, 38.0)}
    assert corners(1300) == {(-114.0, 38.0), (-112.0, 38.0), (-114.0, 40.0)}
    assert corners(5000) == {(-114.0, 38.0), (-112.0, 38.0), (-114.0, 40.0), (-112.0, 40.0)}


def test_each_site_has_one_cell_of_the_global_grid(spark):
    sites = spark.createDataFrame(
        [("a", -112.0, 41.0), ("a", -112.0, 41.0), ("b", -110.0, 40.0), ("c", 180.0, 90.0), ("d", -180.0, -90.0), ("e", None, 1.0), ("f", 180.5, 0.0)],
        "site_id string, lon double, lat double",
    )
    cells = {r.grid_id: r for r in spatial.sites_per_cell(spatial.global_grid(spark), sites).collect()}
    assert len(cells) == 16200
    assert {k: r.n_sites for k, r in cells.items() if r.n_sites} == {"11735": 1, "11736": 1, "16200": 1, "1": 1}
    assert tuple(cells["11735"])[1:] == (-112.0, 40.0, -110.0, 42.0, 1)
    with pytest.raises(ValueError, match="180"):
        spatial.global_grid(spark, (7.0, 2.0))


def test_nearest_lines_against_all_lines(spark):
    """Against the distance to densely sampled lines; one point is far from all of them."""
    rng = random.Random(5)
    lines = {i: [(-112 + rng.uniform(-1, 1), 41 + rng.uniform(-1, 1)) for _ in range(4)] for i in range(12)}
    rows = [(i, 100 + i, i % 7 or None, 0, k, *p) for i, line in lines.items() for k, p in enumerate(line)]
    vertices = spark.createDataFrame(rows, "feature_id long, comid long, stream_order int, part int, seq int, lon double, lat double")
    points = [(-112 + rng.uniform(-1, 1), 41 + rng.uniform(-1, 1)) for _ in range(60)] + [(-90.0, 30.0)]
    got = spatial.nearest_lines(spark.createDataFrame(points, "lon double, lat double"), vertices).collect()

    def vector(lon, lat):
        lon, lat = np.radians(lon), np.radians(lat)
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1)

    def distance(point, line):
        t = np.linspace(0, 1, 20001)[:, None]
        ends = [vector(*p) for p in line]
        arcs = np.concatenate([a * (1 - t) + b * t for a, b in zip(ends, ends[1:])])
        arcs /= np.linalg.norm(arcs, axis=1)[:, None]
        return 2 * 6371010 * np.arcsin(np.linalg.norm(arcs - vector(*point), axis=1).min() / 2)

    assert len(got) == len(points)
    for r in got:
        far = {100 + i: distance((r.lon, r.lat), line) for i, line in lines.items()}
        assert abs(r.distance_m - min(far.values())) < 2 and far[r.comid] < min(far.values()) + 3


def test_where_streams_meet_the_higher_order_wins(spark):
    rows = [(1, 7, 2, 0, 0, -112.0, 41.0), (1, 7, 2, 0, 1, -112.0, 41.1), (2, 5, None, 0, 0, -112.0, 41.0), (2, 5, None, 0, 1, -112.1, 41.0),
            (3, 9, 4, 0, 0, -112.0, 41.0), (3, 9, 4, 0, 1, -111.9, 41.0), (4, 8, 4, 0, 0, -112.0, 41.0), (4, 8, 4, 0, 1, -112.0, 40.9)]
    vertices = spark.createDataFrame(rows, "feature_id long, comid long, stream_order int, part int, seq int, lon double, lat double")
    point = spark.createDataFrame([(-112.0, 41.0)], "lon double, lat double")
    assert [tuple(r)[2:] for r in spatial.nearest_lines(point, vertices).collect()] == [(8, 4, pytest.approx(0, abs=1e-6))]
    assert [tuple(r)[2:] for r in spatial.nearest_lines(point, vertices.limit(0)).collect()] == [(None, None, None)]
