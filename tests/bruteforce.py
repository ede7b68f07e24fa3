"""Plain-Python versions of the zonal jobs, used as independent checks of the Spark plans.

They loop over cells and polygons directly (ray casting, shoelace clipping), which is only
feasible on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

R = 6370997.0
LAT0 = math.radians(45.0)
LON0 = -100.0
DAY0 = dt.date(1900, 1, 1)
SUM_VARS = {"pr", "pet", "etr"}


def table(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def inverse_laea(x: float, y: float) -> tuple[float, float]:
    rho = math.hypot(x, y)
    if rho == 0:
        return LON0, math.degrees(LAT0)
    c = 2 * math.asin(rho / (2 * R))
    lat = math.asin(math.cos(c) * math.sin(LAT0) + y * math.sin(c) * math.cos(LAT0) / rho)
    lon = LON0 + math.degrees(
        math.atan2(x * math.sin(c), rho * math.cos(LAT0) * math.cos(c) - y * math.sin(LAT0) * math.sin(c))
    )
    return lon, math.degrees(lat)


def lonlat(shape: dict):
    if shape["crs"] == "EPSG:2163":
        return [[[list(inverse_laea(*v)) for v in ring] for ring in poly] for poly in shape["geometry"]]
    return shape["geometry"]


def inside_ring(px, py, ring) -> bool:
    n = len(ring)
    c = False
    for i in range(n):
        x1, y1 = ring[i]
        x2, y2 = ring[(i + 1) % n]
        if (y1 <= py < y2) or (y2 <= py < y1):
            xc = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
            if xc > px:
                c = not c
    return c


def inside_polygon(px, py, poly) -> bool:
    return sum(inside_ring(px, py, r) for r in poly) % 2 == 1


def slug_all(name: str) -> str:
    return name.lower().replace(" ", "-").replace("'", "")


def history_zone(shape: dict) -> tuple:
    if shape["layer"] == "tribes":
        return ("tribes", None if shape["name"] is None else slug_all(shape["name"]))
    return (shape["layer"], shape["feature_id"])


def members(shapes, grid, zone_fn) -> dict:
    """zone -> set of (cx, cy) whose centre is inside some polygon of the zone."""
    out = defaultdict(set)
    for s in shapes:
        z = zone_fn(s)
        out[z]
        for poly in lonlat(s):
            xs = [v[0] for r in poly for v in r]
            ys = [v[1] for r in poly for v in r]
            cx0 = max(0, int(math.floor((min(xs) - grid["x0"]) / grid["dx"])) - 1)
            cx1 = min(grid["nx"] - 1, int(math.floor((max(xs) - grid["x0"]) / grid["dx"])) + 1)
            cy0 = max(0, int(math.floor((grid["y0"] - max(ys)) / grid["dy"])) - 1)
            cy1 = min(grid["ny"] - 1, int(math.floor((grid["y0"] - min(ys)) / grid["dy"])) + 1)
            for cx in range(cx0, cx1 + 1):
                for cy in range(cy0, cy1 + 1):
                    px = grid["x0"] + (cx + 0.5) * grid["dx"]
                    py = grid["y0"] - (cy + 0.5) * grid["dy"]
                    if inside_polygon(px, py, poly):
                        out[z].add((cx, cy))
    return out


def daily_values(tiles) -> dict:
    """(variable, cx, cy, date) -> value or None, for '.nc' files with copies removed."""
    seen = set()
    out = {}
    for t in tiles:
        if not t["source_path"].endswith(".nc") or t["tile_id"] in seen:
            continue
        seen.add(t["tile_id"])
        base = t["source_path"].rsplit("/", 1)[-1]
        var = re.split(r"[^A-Za-z0-9]+", base)[0]
        m = re.match(r"^[^=]*=([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)", t["layer_name"])
        day = DAY0 + dt.timedelta(days=math.floor(float(m.group(1))))
        for i, v in enumerate(t["cell_values"]):
            cx = t["cx0"] + i % t["ncols"]
            cy = t["cy0"] + i // t["ncols"]
            missing = v is None or (isinstance(v, float) and math.isnan(v)) or v == t["nodata"]
            out[(var, cx, cy, day)] = None if missing else v
    return out


def cell_months(daily: dict) -> dict:
    """(variable, cx, cy, month) -> (days, value)."""
    groups = defaultdict(list)
    for (var, cx, cy, day), v in daily.items():
        groups[(var, cx, cy, day.replace(day=1))].append(v)
    out = {}
    for k, vs in groups.items():
        if any(v is None for v in vs):
            out[k] = (len(vs), None)
        elif k[0] in SUM_VARS:
            out[k] = (len(vs), sum(vs))
        else:
            out[k] = (len(vs), sum(vs) / len(vs))
    return out
