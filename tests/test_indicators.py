"""Trends, drought and growing seasons compared with plain Python over whole tables."""

import datetime as dt
import math
import os
from collections import defaultdict
from statistics import NormalDist, mean

import pytest

from tests.bruteforce import table
from gridseries.plans.indicators import drought_index, drought_scores, growing_seasons, pixel_seasons, series_trends

STORED = "schema_name string, table_name string, id string, variable string, date date, value double"


def close(got: dict, expected: dict, within: float = 1e-6) -> bool:
    alike = lambda a, b: a == b or (a is not None and b is not None and math.isclose(a, b, abs_tol=within))
    return got.keys() == expected.keys() and all(alike(a, b) for k in got for a, b in zip(got[k], expected[k], strict=True))


def plain_drought(stored: list[dict], months: int) -> dict:
    values = defaultdict(list)
    for r in stored:
        if r["schema_name"] == "historical" and None not in (r["id"], r["date"], r["value"]) and not math.isnan(r["value"]):
            values[r["table_name"], r["id"], r["variable"], r["date"].year * 12 + r["date"].month - 1].append(r["value"])
    balances = {}
    for table_name, id_, variable, month in values:
        span = [(table_name, id_, v, month - k) for k in range(months) for v in ("pr", "pet")]
        if variable == "pr" and all(s in values for s in span):
            balances[table_name, id_, month] = round(sum(mean(values[s]) * (1 if s[2] == "pr" else -1) for s in span), 6)
    out = {}
    for (t, i, m), b in balances.items():
        others = [x for (t2, i2, m2), x in balances.items() if (t2, i2, m2 % 12) == (t, i, m % 12)]
        rank = sum(x < b for x in others) + (others.count(b) + 1) / 2
        out[t, i, dt.date(m // 12, m % 12 + 1, 1)] = (b, len(others), round(NormalDist().inv_cdf((rank - 0.44) / (len(others) + 0.12)), 4))
    return out


@pytest.mark.parametrize("months", [1, 3])
def test_drought_index(spark, data_root, months):
    tables = os.path.join(data_root, "odd")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in drought_index(spark, tables, months).collect()}
    assert got and close(got, plain_drought(table(os.path.join(tables, "stored_series.parquet")), months))


def test_drought_index_of_equal_years_and_gaps(spark):
    rows = [("historical", "huc", "1", v, dt.date(y, m, 1), 5.0) for v in ("pr", "pet") for y in (2001, 2002) for m in (1, 2, 4)]
    got = drought_scores(spark.createDataFrame(rows, STORED), 2).collect()
    assert [(r["date"].month, r["years"], r["drought_index"]) for r in got] == [(2, 2, 0.0)] * 2


def test_trend_counts_ties_and_needs_two_years(spark):
    rows = [("historical", "huc", "1", "pr", dt.date(2000 + k, 1, 1), v) for k, v in enumerate([1.0, 1.0, 3.0, 4.0])]
    rows += [("historical", "huc", "1", "pr", dt.date(2003, 1, 15), 9.0)]  # the same month again: the smaller value counts
    rows += [("historical", "huc", "2", "pr", dt.date(2000, m, 1), 1.0) for m in (1, 2)]
    rows += [("historical", "huc", "3", "pr", dt.date(2000 + k, 1, 1), 1.0) for k in range(3)]
    got = {r["id"]: r for r in series_trends(spark.createDataFrame(rows, STORED)).collect()}
    assert got.keys() == {"1", "3"}
    assert (got["1"]["pairs"], got["1"]["slope"], got["1"]["score"]) == (6, 1.0, 5)
    assert got["1"]["z"] == pytest.approx(4 / math.sqrt((4 * 3 * 13 - 2 * 1 * 9) / 18))
    assert (got["3"]["slope"], got["3"]["z"], got["3"]["significant"]) == (0.0, 0.0, False)


def plain_seasons(pixels: list[dict]) -> dict:
    seen, days = set(), defaultdict(list)
    for p in pixels:
        key = (p["grid_id"], p["cx"], p["cy"], p["scene_id"])
        good = p["band"] == "NDVI" and p["product"] in ("mod13", "myd13") and p["qa"] is not None and p["qa"] & 3 == 0
        if good and p["value"] is not None and not math.isnan(p["value"]) and key not in seen:
            seen.add(key)
            days[*key[:3], p["ts"].date()].append(p["value"])
    years = defaultdict(list)
    for (g, x, y, d), v in sorted(days.items()):
        years[g, x, y, d.year].append((d.timetuple().tm_yday, mean(v)))
    out = {}
    for key, v in years.items():
        values = [b for _, b in v]
        middle, top = (min(values) + max(values)) / 2, values.index(max(values))

        def crossing(order, step):
            for k in order:
                if values[k] < middle:
                    (d0, v0), (d1, v1) = v[k], v[k + step]
                    return d0 + (middle - v0) / (v1 - v0) * (d1 - d0)

        out[key] = (len(v), v[top][0], crossing(range(top - 1, -1, -1), 1), crossing(range(top + 1, len(v)), -1))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_growing_seasons(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in growing_seasons(spark, tables).collect()}
    assert got and close(got, plain_seasons(table(os.path.join(tables, "scene_pixels.parquet"))))


def test_a_season_needs_low_values_on_both_sides(spark):
    values = {1: 100.0, 11: 300.0, 21: 500.0, 31: 450.0}
    rows = [("s%d" % d, "mod13", dt.datetime(2020, 1, d), "g", 0, 0, 0, "NDVI", v) for d, v in values.items()]
    rows += [("t", "mod13", dt.datetime(2020, 1, 25), "g", 0, 0, 1, "NDVI", 900.0), ("u", "mod13", dt.datetime(2020, 1, 26), "g", 0, 0, None, "NDVI", 900.0)]
    got = pixel_seasons(spark.createDataFrame(rows, "scene_id string, product string, ts timestamp, grid_id string, cx int, cy int, qa long, band string, value double")).first()
    assert tuple(got)[4:] == (4, 21, pytest.approx(11.0), None)
