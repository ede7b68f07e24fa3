"""Areas of zones against clipping and counting in and out, on made-up polygons and region files."""

import itertools
import json
import random

import numpy as np
import pytest

from gridseries.functions.planar import covered_area
from gridseries.operators.spatial import Grid, coverage_weights
from gridseries.plans import zones

GRID = Grid("t", 0.0, 10.0, 1.0, 1.0, 10, 10)


def area(ring):
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1], strict=True))) / 2


def common(*triangles):
    """Area that all of some triangles share, by clipping one with the sides of the others."""
    ring = triangles[0]
    for other in triangles[1:]:
        for a, b in zip(other, other[1:] + other[:1], strict=True):
            side = [(b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]) for c in ring]
            kept = []
            for k, (c, s) in enumerate(zip(ring, side, strict=True)):
                d, t = ring[(k + 1) % len(ring)], side[(k + 1) % len(ring)]
                kept += [c] if s >= 0 else []
                if s * t < 0:
                    kept.append([c[i] + s / (s - t) * (d[i] - c[i]) for i in (0, 1)])
            ring = kept
    return area(ring) if len(ring) > 2 else 0.0


def triangle(rng, low, high, round_to=None):
    while True:
        ring = [[round(rng.uniform(low, high), round_to) if round_to is not None else rng.uniform(low, high) for _ in "xy"] for _ in "abc"]
        turn = (ring[1][0] - ring[0][0]) * (ring[2][1] - ring[0][1]) - (ring[1][1] - ring[0][1]) * (ring[2][0] - ring[0][0])
        if turn:
            return ring if turn > 0 else ring[::-1]


def union(triangles):
    return sum((-1) ** (n + 1) * common(*some) for n in range(1, len(triangles) + 1) for some in itertools.combinations(triangles, n))


@pytest.mark.parametrize("round_to", [None, 0, 1])
def test_union_and_common_area_in_a_cell(round_to):
    rng, box = random.Random(4), [[0, 0], [1, 0], [1, 1], [0, 1]]
    for _ in range(150):
        three = [triangle(rng, -1, 2, round_to) for _ in range(3)]
        edges = np.array([(k, *a, *b) for k, t in enumerate(three) for a, b in zip(t, t[1:] + t[:1], strict=True)]).T
        clipped = sum((-1) ** (n + 1) * common(box, *some) for n in (1, 2, 3) for some in itertools.combinations(three, n))
        assert covered_area(edges, np.zeros(9, int), 1) == pytest.approx(clipped, abs=1e-9)
        assert covered_area(edges[:, :6], np.repeat([0, 1], 3), 2) == pytest.approx(common(box, *three[:2]), abs=1e-9)


def test_many_small_polygons_in_a_cell():
    squares = [[(x, y), (x + 1.5, y), (x + 1.5, y + 1.5), (x, y + 1.5)] for x in range(30) for y in range(30)]
    edges = np.array([(k, *a, *b) for k, s in enumerate(squares) for a, b in zip(s, s[1:] + s[:1], strict=True)]).T
    edges[1:] /= 40
    assert covered_area(edges, np.zeros(edges.shape[1], int), 1) == pytest.approx((30.5 / 40) ** 2)


def rectangle(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_weights_count_overlaps_once(spark):
    """Overlapping, nested and repeated features, one beside a hole of another, and random triangles."""
    rng = random.Random(5)
    three = [triangle(rng, 0, 10) for _ in range(3)]
    big, hole = rectangle(0.5, 0.5, 6.5, 6.5), rectangle(2.2, 2.2, 4.4, 4.4)
    shapes = {
        "across": [[[rectangle(1.0, 1.0, 3.5, 3.5)]], [[rectangle(2.2, 2.2, 5.5, 5.5)]]],
        "nested": [[[big]], [[rectangle(1.2, 1.2, 1.4, 1.4)]]],
        "repeated": [[[big]], [[big]], [[big[::-1]]]],
        "in a hole": [[[big, hole]], [[rectangle(2.2, 2.2, 3.3, 4.4)]]],
        None: [[[t]] for t in three],
    }
    expected = {"across": 2.5**2 + 3.3**2 - 1.3**2, "nested": 36.0, "repeated": 36.0, "in a hole": 36 - 2.2 * 1.1, None: union(three)}
    table = spark.createDataFrame([(k, g) for k, features in shapes.items() for g in features], "k string, geometry array<array<array<array<double>>>>")
    cells = coverage_weights(table, ["k"], GRID).collect()
    assert all(0 < r["weight"] <= 1 for r in cells) and len({(r["k"], r["cx"], r["cy"]) for r in cells}) == len(cells)
    assert {k: sum(r["weight"] for r in cells if r["k"] == k) for k in shapes} == pytest.approx(expected, abs=1e-7)


def feature(key, name, geometry):
    kind = geometry and ("MultiPolygon" if isinstance(geometry[0][0][0], list) else "Polygon")
    return {"type": "Feature", "properties": {"id": key, "name": name}, "geometry": geometry and {"type": kind, "coordinates": geometry}}


def test_region_files(spark, tmp_path):
    """Made-up files, some of them unreadable."""
    one, two = rectangle(0, 0, 1, 1), rectangle(0.5, 0, 2, 1)
    files = [
        ("huc.geojson", [feature(17, "B", [one]), feature(17, "A ", [two]), feature("017", "é'", [[one], [two]]), feature("x", None, None)]),
        ("huc.geojson", [feature("17", "C", [rectangle(5, 5, 6, 6)]), feature(None, "n", [one]), feature(None, None, [one])]),
        ("blm.geojson", []),
    ]
    texts = [(name, json.dumps({"type": "FeatureCollection", "features": x})) for name, x in files]
    texts += [("tribes.geojson", x) for x in ("", "{", "[1]", '{"type": "Feature"}', texts[0][1][:-20])]
    table = spark.createDataFrame([(k, *x) for k, x in enumerate(texts)], "file_id long, file_name string, content string")
    table.write.parquet(f"{tmp_path}/region_files.parquet")
    found = {(r["region_type"], r["id"]): tuple(r)[2:] for r in zones.region_file_load(spark, str(tmp_path)).collect()}
    expected = {
        ("huc", "17"): ("A ", 3, 0, 0, 6, 6, 3), ("huc", "017"): ("é'", 1, 0, 0, 2, 1, 2),
        ("huc", "x"): (None, 1, None, None, None, None, None), ("huc", None): ("n", 2, 0, 0, 1, 1, 1),
    }
    assert set(found) == set(expected)
    for key, row in expected.items():
        assert found[key][:2] == row[:2] and found[key][2:] == (row[2:] if row[2] is None else pytest.approx(row[2:]))


def test_overlaps_between_layers(spark):
    box = lambda *corners: [[rectangle(*map(float, corners))]]
    a, b = [[0.0, 0.0], [1.0, 0.1], [0.3, 0.9]], [[0.2, 0.1], [0.9, 0.8], [0.1, 0.7]]
    rows = [
        ("county", "1", box(0, 0, 2, 2)), ("huc", "1", box(1, 1, 3, 3)), ("huc", "1", box(1, 1, 2, 3)), ("huc", "2", box(2, 0, 3, 1)),
        ("blm", None, box(0.3, 0.3, 0.4, 0.4)), ("blm", None, box(0.3, 0.3, 0.4, 0.4)), ("county", "2", [[[[x + 10, y] for x, y in a]]]), ("huc", "3", [[[[x + 10, y] for x, y in b]]]),
    ]
    found = zones.zone_overlaps(spark.createDataFrame(rows, "region_type string, feature_id string, geometry array<array<array<array<double>>>>")).collect()
    expected = {
        ("county", "1", "huc", "1"): 1 / 4, ("huc", "1", "county", "1"): 1 / 4, ("county", "1", "blm", None): 0.01 / 4, ("blm", None, "county", "1"): 1,
        ("county", "2", "huc", "3"): common(a, b) / area(a), ("huc", "3", "county", "2"): common(a, b) / area(b),
    }
    assert {tuple(r)[:4]: r["share"] for r in found} == pytest.approx(expected) and len(found) == len(expected)
