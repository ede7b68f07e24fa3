import math
import os

import pytest

from gridseries.plans.history import gridded_history
from gridseries.session import read_table
from tests import bruteforce as bf


@pytest.fixture(scope="module")
def tables(spark, mid_dir):
    return {n: read_table(spark, mid_dir, n) for n in ("daily_tiles", "region_shapes", "grid_specs")}


def _expected(mid_dir, pool_by_name=False):
    shapes = bf.table(os.path.join(mid_dir, "region_shapes.parquet"))
    grid = [g for g in bf.table(os.path.join(mid_dir, "grid_specs.parquet")) if g["grid_id"] == "gridmet_4km"][0]
    zone_fn = (lambda s: (s["layer"], s["name"])) if pool_by_name else bf.history_zone
    mem = bf.members(shapes, grid, zone_fn)
    months = bf.cell_months(bf.daily_values(bf.table(os.path.join(mid_dir, "daily_tiles.parquet"))))
    var_months = {(k[0], k[3]) for k in months}
    out = {}
    for z, cells in mem.items():
        for var, month in var_months:
            vals = [months[(var, cx, cy, month)][1] for cx, cy in cells if (var, cx, cy, month) in months]
            vals = [v for v in vals if v is not None]
            out[(*z, var, month)] = sum(vals) / len(vals) if vals else None
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_history_matches_bruteforce(tables, mid_dir):
    got = gridded_history(tables["daily_tiles"], tables["region_shapes"], tables["grid_specs"]).collect()
    exp = _expected(mid_dir)
    got_map = {(r.region_type, r.id, r.variable, r.date): r.value for r in got}
    assert len(got) == len(got_map) == len(exp)
    bad = [k for k in exp if not _close(exp[k], got_map.get(k))]
    assert not bad, bad[:5]


def test_history_by_name_matches_bruteforce(tables, mid_dir):
    got = gridded_history(
        tables["daily_tiles"], tables["region_shapes"], tables["grid_specs"], zone_by="name"
    ).collect()
    exp = _expected(mid_dir, pool_by_name=True)
    got_map = {(r.region_type, r.name, r.variable, r.date): r.value for r in got}
    assert len(got) == len(exp)
    bad = [k for k in exp if not _close(exp[k], got_map.get(k))]
    assert not bad, bad[:5]
