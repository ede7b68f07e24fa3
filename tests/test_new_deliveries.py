import datetime as dt
import os
from gridseries.plans.history import cell_extremes, historical_series_refresh
from gridseries.session import read_table


def test_cell_extremes(spark):
    rain = [0.0, 0.5, None, 0.2, 0.1, 0.0, 12.0]  # None: the day is absent
    rows = [("pr", "g", 0, 0, dt.date(2020, 1, 1 + k), v) for k, v in enumerate(rain) if v is not None]
    rows += [("tmmn", "g", 0, 0, dt.date(2020, 1, 1), 270.0), ("tmmn", "g", 0, 0, dt.date(2020, 1, 1), 270.0)]
    rows += [("tmmx", "g", 0, 0, dt.date(2020, 1, 1), 300.0), ("tmmx", "g", 0, 0, dt.date(2020, 1, 2), None)]
    cells = spark.createDataFrame(rows, "variable string, grid_id string, cx int, cy int, date date, value double")
    assert {r["variable"]: r["value"] for r in cell_extremes(cells).collect()} == {
        "dry_spell": 3.0, "heavy_rain_days": 1.0, "frost_days": 1.0, "summer_days": None}
