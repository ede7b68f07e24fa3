import math

import pytest
from pyspark.sql import functions as F

from gridseries.operators.spatial import Grid, centre_membership, coverage_weights, crop_window
from gridseries.sources.regions import regions_lonlat
from tests import bruteforce as bf

GRID = Grid("t", 0.0, 10.0, 1.0, 1.0, 10, 10)
GEOM = "k string, geometry array<array<array<array<double>>>>"

# Made-up polygons: a square, a triangle with a triangular hole, an open ring, a rectangle
# with vertical sides on cell edges, a concave shape and two pieces of one zone.
SHAPES = [
    ("square", [[[[1.0, 3.0], [4.0, 3.0], [4.0, 7.0], [1.0, 7.0], [1.0, 3.0]]]]),
    ("holed", [[[[0.2, 0.2], [9.8, 0.2], [0.2, 9.8], [0.2, 0.2]], [[1.1, 1.1], [1.1, 2.9], [2.9, 1.1], [1.1, 1.1]]]]),
    ("open", [[[[5.3, 5.3], [8.7, 5.6], [6.1, 9.2]]]]),
    ("half", [[[[0.5, 9.5], [2.5, 9.5], [2.5, 8.0], [0.5, 8.0], [0.5, 9.5]]]]),
    ("concave", [[[[1.2, 1.3], [8.8, 1.1], [8.4, 6.6], [5.1, 3.2], [1.7, 7.9], [1.2, 1.3]]]]),
    ("pieces", [[[[0.1, 0.1], [0.9, 0.1], [0.9, 0.9], [0.1, 0.9]]], [[[9.1, 9.1], [9.9, 9.2], [9.5, 9.9], [9.1, 9.1]]]]),
]


def ring_area(r):
    n = len(r)
    return abs(sum(r[i][0] * r[(i + 1) % n][1] - r[(i + 1) % n][0] * r[i][1] for i in range(n))) / 2


def poly_area(p):
    return ring_area(p[0]) - sum(ring_area(h) for h in p[1:])


def clip_area(poly, x0, x1, y0, y1):
    """Area of a polygon (with holes) inside a box, by Sutherland-Hodgman clipping."""
    def clip(ring):
        pts = ring[:-1] if ring[0] == ring[-1] else ring
        for axis, bound, keep_greater in ((0, x0, True), (0, x1, False), (1, y0, True), (1, y1, False)):
            out = []
            for i in range(len(pts)):
                a, b = pts[i], pts[(i + 1) % len(pts)]
                ina = (a[axis] >= bound) if keep_greater else (a[axis] <= bound)
                inb = (b[axis] >= bound) if keep_greater else (b[axis] <= bound)
                if ina:
                    out.append(a)
                if ina != inb:
                    t = (bound - a[axis]) / (b[axis] - a[axis])
                    out.append([a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])])
            pts = out
            if not pts:
                return 0.0
        return ring_area(pts)
    return clip(poly[0]) - sum(clip(h) for h in poly[1:])


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame(SHAPES, GEOM)


def test_weights_match_clipping(shapes):
    got = {(r.k, r.cx, r.cy): r.weight for r in coverage_weights(shapes, ["k"], GRID).collect()}
    for k, geom in SHAPES:
        exp = {}
        for cx in range(GRID.nx):
            for cy in range(GRID.ny):
                a = sum(clip_area(p, cx, cx + 1.0, 9.0 - cy, 10.0 - cy) for p in geom)
                if a > 1e-9:
                    exp[(k, cx, cy)] = min(a, 1.0)
        mine = {key: w for key, w in got.items() if key[0] == k}
        assert set(mine) == set(exp), k
        assert all(math.isclose(mine[x], exp[x], abs_tol=1e-9) for x in exp), k
        assert math.isclose(sum(mine.values()), sum(poly_area(p) for p in geom), abs_tol=1e-9)


def test_membership_matches_ray_casting(shapes):
    got = {(r.k, r.cx, r.cy) for r in centre_membership(shapes, ["k"], GRID).collect()}
    exp = set()
    for k, geom in SHAPES:
        for cx in range(GRID.nx):
            for cy in range(GRID.ny):
                if any(bf.inside_polygon(cx + 0.5, 9.5 - cy, p) for p in geom):
                    exp.add((k, cx, cy))
    assert got == exp


def test_crop_window(spark, shapes):
    regions = shapes.select(
        "k", "geometry",
        F.expr("array_min(transform(flatten(flatten(geometry)), v -> v[0]))").alias("xmin"),
        F.expr("array_max(transform(flatten(flatten(geometry)), v -> v[0]))").alias("xmax"),
        F.expr("array_min(transform(flatten(flatten(geometry)), v -> v[1]))").alias("ymin"),
        F.expr("array_max(transform(flatten(flatten(geometry)), v -> v[1]))").alias("ymax"),
    )
    got = {r.k: (r.cx_min, r.cx_max, r.cy_min, r.cy_max) for r in crop_window(regions, GRID, ["k"]).collect()}
    assert got["square"] == (1, 3, 3, 6)
    assert got["pieces"] == (0, 9, 0, 9)


def test_county_reprojection_round_trip(spark):
    # Made-up county vertices in the equal-area system, including the projection centre.
    pts = [(0.0, 0.0), (-1751133.46, 836333.2), (250000.0, -400000.0)]
    df = spark.createDataFrame(
        [("county", "1", "n", "s", "EPSG:2163", [[[list(p) for p in pts]]])],
        "layer string, feature_id string, name string, state_name string, crs string, geometry array<array<array<array<double>>>>",
    )
    ring = regions_lonlat(df).first()["geometry"][0][0]
    for (x, y), (lon, lat) in zip(pts, ring):
        elon, elat = bf.inverse_laea(x, y)
        assert math.isclose(lon, elon, abs_tol=1e-9) and math.isclose(lat, elat, abs_tol=1e-9)
    assert tuple(ring[0]) == (-100.0, 45.0)


def box(*corners):
    x0, y0, x1, y1 = map(float, corners)
    return [[[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]]


def test_features_of_one_zone_are_filled_apart(spark):
    rows = [("two", box(0, 0, 4, 4)), ("two", box(2, 0, 6, 4)), ("twice", box(0, 0, 2, 2)), ("twice", box(0, 0, 2, 2))]
    cells = centre_membership(spark.createDataFrame(rows, GEOM), ["k"], GRID)
    assert {r["k"]: r["count"] for r in cells.groupBy("k").count().collect()} == {"two": 24, "twice": 4}


@pytest.mark.parametrize("zone", [(3, -2, 5, 5), (3, 5, 5, 12), (-2, 3, 5, 5), (5, 3, 12, 5)])
def test_weights_of_zones_that_cross_an_edge_of_the_grid(spark, zone):
    x0, y0, x1, y1 = zone
    inside = (min(x1, 10) - max(x0, 0)) * (min(y1, 10) - max(y0, 0))
    weights = coverage_weights(spark.createDataFrame([("k", box(*zone))], GEOM), ["k"], GRID)
    assert weights.agg(F.sum("weight")).first()[0] == pytest.approx(inside)
