"""Column expressions against plain-Python versions on hand-built values."""

import math

import pytest
from pyspark.sql import functions as F

from limnos.functions import grid as G
from limnos.functions import sphere as S
from limnos.functions.datum import nad27_to_wgs84, nad27_to_wgs84_py
from limnos.functions.numeric import parse_number
from limnos.functions.text import contains_any_ignore_case, is_malformed_id, null_blanks

NUMBER_TEXTS = [
    ("1", 1.0), ("-2.5", -2.5), ("+.5", 0.5), ("1e3", 1000.0), ("  7.25 ", 7.25), ("\t3\n", 3.0), ("4.", 4.0),
    ("1,200", None), ("<0.5", None), ("NaN", None), ("Inf", None), ("ND", None), ("*Non-detect", None),
    ("", None), (" ", None), ("0x1A", None), ("١٢", None), ("1e", None), (None, None),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_TEXTS], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in NUMBER_TEXTS]


def test_malformed_ids(spark):
    ids = ["USGS-1", " USGS-2", "USGS-3 ", "-WRD-4", "ORG/5", "Ünï-6", "", "x", None]
    df = spark.createDataFrame([(i,) for i in ids], "site_id string")
    got = [r.m for r in df.select(is_malformed_id(F.col("site_id")).alias("m")).collect()]
    assert got == [False, True, True, True, False, False, False, False, False]


def test_null_blanks_and_phrases(spark):
    df = spark.createDataFrame([("",), (" ",), ("<Blank>",), ("  ",), ("x",), (None,)], "t string")
    got = [r.t for r in df.select(null_blanks(F.col("t"), ["", " ", "<Blank>"]).alias("t")).collect()]
    assert got == [None, None, None, "  ", "x", None]
    df = spark.createDataFrame([("Sample NOT Analyzed today",), ("fine",), (None,)], "c string")
    got = [r.h for r in df.select(contains_any_ignore_case(F.col("c"), ["not analyzed"]).alias("h")).collect()]
    assert got == [True, False, False]


def test_cell_id_matches_counting_rule(spark):
    pts = [(-180.0, -90.0), (-121.5, 36.2), (-120.0, 36.0), (179.99, 89.99), (180.0, 90.0), (0.0, 0.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = [r.g for r in df.select(G.cell_id(F.col("lon"), F.col("lat")).alias("g")).collect()]

    def brute(lon, lat):
        col = min(int(math.floor((lon + 180) / 2)), 179)
        row = min(int(math.floor((lat + 90) / 2)), 89)
        return str(row * 180 + col + 1)

    assert got == [brute(x, y) for x, y in pts]
    with pytest.raises(ValueError):
        G.grid_shape(7.0, 2.0)


def test_nad27_shift_column_equals_python(spark):
    pts = [(-120.0, 40.0), (-110.5, 36.25), (-100.0, 30.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    lon, lat = nad27_to_wgs84(F.col("lon"), F.col("lat"))
    got = df.select(lon.alias("x"), lat.alias("y")).collect()
    for (x0, y0), r in zip(pts, got):
        x, y = nad27_to_wgs84_py(x0, y0)
        assert math.isclose(r.x, x, abs_tol=1e-12) and math.isclose(r.y, y, abs_tol=1e-12)
        # The shift moves a western US point by tens of metres, mostly westward.
        assert 1e-5 < abs(r.x - x0) < 2e-3 and abs(r.y - y0) < 1e-3


def _haversine(lon1, lat1, lon2, lat2, r=6_371_010.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(h))


def _brute_arc_distance(lon, lat, a, b, steps=20000):
    """Distance to an arc by sampling points along the great circle between a and b."""
    ax = S_vec(*a)
    bx = S_vec(*b)
    best = float("inf")
    omega = math.acos(max(-1.0, min(1.0, sum(u * v for u, v in zip(ax, bx)))))
    for i in range(steps + 1):
        t = i / steps
        if omega < 1e-15:
            q = ax
        else:
            s1 = math.sin((1 - t) * omega) / math.sin(omega)
            s2 = math.sin(t * omega) / math.sin(omega)
            q = [s1 * u + s2 * v for u, v in zip(ax, bx)]
        qlon = math.degrees(math.atan2(q[1], q[0]))
        qlat = math.degrees(math.asin(max(-1.0, min(1.0, q[2]))))
        best = min(best, _haversine(lon, lat, qlon, qlat))
    return best


def S_vec(lon, lat):
    lam, phi = math.radians(lon), math.radians(lat)
    return [math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)]


def test_point_arc_distance_matches_sampling(spark):
    edge = (-120.0, 40.0, -119.0, 40.5)
    pts = [(-119.5, 40.3), (-121.0, 40.0), (-118.9, 40.6), (-119.5, 40.2), (-120.0, 40.0)]
    df = spark.createDataFrame([(*p, *edge) for p in pts], "lon double, lat double, lon1 double, lat1 double, lon2 double, lat2 double")
    df = df.withColumns(S.arc_columns("e_", F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2")))
    df = df.withColumns(S.normal_columns("e_"))
    px, py, pz = S.unit_vector(F.col("lon"), F.col("lat"))
    got = [r.d for r in df.select(S.point_arc_distance(px, py, pz, "e_", 6_371_010.0).alias("d")).collect()]
    for (lon, lat), d in zip(pts, got):
        want = _brute_arc_distance(lon, lat, edge[:2], edge[2:])
        assert abs(d - want) < max(1.0, want * 1e-4), (lon, lat, d, want)
