"""Storms compared with a flood fill over single cells."""

import datetime as dt
import os
import random

import pytest

from tests.bruteforce import daily_values, table
from gridseries.plans.storms import rain_storms, storms

CELL = "grid_id string, date date, cx int, cy int, value double"
DAY = dt.timedelta(days=1)


def flood(wet: dict) -> list[tuple]:
    """Storms of {(grid, date, cx, cy): value}."""
    left, out = set(wet), []
    while left:
        queue = [left.pop()]
        storm = set(queue)
        while queue:
            g, d, x, y = queue.pop()
            near = {(g, d, x + 1, y), (g, d, x - 1, y), (g, d, x, y + 1), (g, d, x, y - 1), (g, d + DAY, x, y), (g, d - DAY, x, y)} & left
            left -= near
            storm |= near
            queue += near
        g, start, x, y = min(storm, key=lambda c: (c[1], c[3], c[2]))
        rain = [wet[c] for c in storm]
        out.append((g, start, x, y, max(c[1] for c in storm), len({c[2:] for c in storm}), len(storm), round(sum(rain), 6), max(rain)))
    return sorted(out)


def rows(df) -> list[tuple]:
    return sorted(tuple(round(v, 6) if k == "rain" else v for k, v in r.asDict().items()) for r in df.collect())


@pytest.mark.parametrize("share", [0.0, 0.2, 0.45])
def test_storms_equal_a_flood_fill(spark, share):
    rng = random.Random(5)
    places = [(g, dt.date(2020, 2, 27) + k * DAY, x, y) for g in ("a", "b") for k in range(5) for x in range(9) for y in range(8)]
    wet = {p: float(rng.randint(10, 90)) for p in places if rng.random() < share}
    cells = [(*p, v) for p, v in wet.items()]
    again = [(*p, 10.0) for p in list(wet)[::3]]  # a smaller value for the same cell and day
    assert rows(storms(spark.createDataFrame(cells + again, CELL))) == flood(wet)


def test_storms_of_tables_with_repeated_and_missing_values(spark, data_root):
    tables = os.path.join(data_root, "odd")
    daily = daily_values(table(os.path.join(tables, "daily_tiles.parquet")))
    wet = {("gridmet_4km", d, x, y): v for (var, x, y, d), v in daily.items() if var == "pr" and v is not None and v >= 10}
    assert wet and rows(rain_storms(spark, tables)) == flood(wet)
