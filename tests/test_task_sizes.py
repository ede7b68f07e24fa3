"""Large inputs are dealt to tasks by what they hold in memory, not by their compressed size."""

import datetime as dt

from pyspark.sql import functions as F

from gridseries.operators.temporal import cell_monthly
from gridseries.plans import history, projection, staged
from gridseries.sources import tiles

TILES = "tile_id long, source_path string, layer int, layer_name string, grid_id string, cx0 int, cy0 int, ncols int, nrows int, nodata double, cell_values array<double>"


def daily_tiles(spark):
    """Two months of two blocks of four cells; every tile comes twice, and the first cell is always missing."""
    start = (dt.date(2015, 1, 1) - dt.date(1900, 1, 1)).days
    rows = [(100 * x + d, "/raw/pr_2015.nc", d, f"rain_day={start + d}", "g", x, 0, 2, 2, -1.0, [-1.0, 1.0, 2.0, 3.0]) for x in (0, 2) for d in range(59)]
    return spark.createDataFrame(rows * 2, TILES)


def test_days_of_a_month_lie_in_one_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TASK_CELLS", 20)
    cells = tiles.daily_cells(daily_tiles(spark)).withColumn("task", F.spark_partition_id())
    months = cells.groupBy("cx", "cy", F.month("date")).agg(F.count("*").alias("days"), F.count_distinct("task").alias("tasks"), F.min("task").alias("task")).collect()
    assert sorted(r["days"] for r in months) == [28] * 8 + [31] * 8
    assert {r["tasks"] for r in months} == {1} and len({r["task"] for r in months}) > 1
    got = cell_monthly(tiles.daily_cells(daily_tiles(spark))).filter("cx = 3 AND cy = 0").collect()
    assert {(r["date"].month, r["days"], r["value"]) for r in got} == {(1, 31, 31.0), (2, 28, 28.0)}


def test_missing_days_are_counted_over_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tiles, "TASK_CELLS", 20)
    daily_tiles(spark).write.parquet(str(tmp_path / "daily_tiles.parquet"))
    got = history.missing_cell_report(spark, str(tmp_path)).collect()
    assert {(r["cx"], r["cy"], r["days"], r["missing_days"], r["always_missing"]) for r in got} == {
        (x, y, 59, 0 if (x % 2, y) != (0, 0) else 59, (x % 2, y) == (0, 0)) for x in range(4) for y in range(2)
    }


def test_months_of_cells_are_dealt_to_many_tasks(spark, monkeypatch, tmp_path):
    """The second block overlaps the first by a column; both carry the days 5 to 10 of January."""
    monkeypatch.setattr(tiles, "TASK_CELLS", 20)
    start = (dt.date(2015, 1, 1) - dt.date(1900, 1, 1)).days - 1
    rows = [(100 * x + d, "/raw/pr_2015.nc", d, f"rain_day={start + d}", "g", x, 0, 2, 1, -1.0, [float(x), -1.0]) for x, days in ((0, range(1, 11)), (1, range(5, 41))) for d in days]
    spark.createDataFrame(rows, TILES).write.parquet(str(tmp_path / "daily_tiles.parquet"))
    got = history.missing_cell_report(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    assert {(r["cx"], r["days"], r["missing_days"], r["always_missing"]) for r in got} == {(0, 10, 0, False), (1, 40, 10, False), (2, 36, 36, True)}
    assert len(got) == 3 and len({r["task"] for r in got}) > 1


def test_months_of_overlapping_blocks_merge_in_many_tasks(spark, monkeypatch):
    """Both blocks hold the cell 1 from the 5th to the 10th; there and later, the first cell of the second block has a value."""
    monkeypatch.setattr(tiles, "TASK_CELLS", 20)
    start = (dt.date(2015, 1, 1) - dt.date(1900, 1, 1)).days - 1
    rows = [(100 * x + d, "/raw/pr_2015.nc", d, f"rain_day={start + d}", "g", x, 0, 2, 1, -1.0, [float(d), 2.0 if x == 0 else -1.0]) for x, days in ((0, range(1, 11)), (1, range(5, 21))) for d in days]
    daily = spark.createDataFrame(rows, TILES)
    first, both = [*range(1, 11)], [2] * 10 + [*range(5, 21)]
    for name, fn in {None: sum, "sum": sum, "mean": lambda v: sum(v) / len(v), "min": min, "max": max}.items():
        got = cell_monthly(tiles.daily_cells(daily), name, daily_tiles=daily).withColumn("task", F.spark_partition_id()).collect()
        assert {(r["cx"], r["days"], r["value"]) for r in got} == {(0, 10, fn(first)), (1, 20, fn(both)), (2, 16, None)}
        assert len(got) == 3 and len({r["task"] for r in got}) > 1


def test_a_layer_is_reduced_in_one_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(projection, "TASK_CELLS", 4)
    model = "tile_id long, source_path string, layer int, layer_time string, grid_id string, cx0 int, cy0 int, ncols int, nrows int, nodata double, cell_values array<double>"
    rows = [(100 * x + k, "/m_s_r1_pr.tif", k, f"2030-{k:02}-16", "g", x, 0, 2, 1, -1.0, [float(k), float(x)]) for x in (0, 2) for k in range(1, 13)]
    square = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 1.0], [0.0, 1.0]]]]
    shapes = spark.createDataFrame([("huc", i, n, None, square, "EPSG:4326") for i, n in (("1", "B"), ("1", "A"), (None, "C"))], "layer string, feature_id string, name string, state_name string, geometry array<array<array<array<double>>>>, crs string")
    grids = spark.createDataFrame([("g", "EPSG:4326", 0.0, 1.0, 1.0, 1.0, 4, 1)], "grid_id string, crs string, x0 double, y0 double, dx double, dy double, nx int, ny int")
    means = projection.projection_means(spark.createDataFrame(rows, model), shapes, grids, None)
    got = means.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["name"], r["id"], r["date"].month, r["value"]) for r in got if r["id"]) == [("A", "1", k, (2 * k + 2) / 4) for k in range(1, 13)]
    assert sorted((r["name"], r["date"].month) for r in got if r["id"] is None) == [("C", k) for k in range(1, 13)]
    assert len({r["task"] for r in got}) > 1


def test_staged_rows_of_a_series_are_rolled_up_in_one_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(staged, "TASK_ROWS", 10)
    rows = [("huc_mod16.csv", f"2015-{m:02}-{d:02}T00:00:00", str(i), "n", "ET", 10.0) for i in range(9) for m in (1, 2) for d in (1, 9)]
    got = staged.monthly_from_staged(spark.createDataFrame(rows, "file_name string, date string, id string, name string, variable string, value double"))
    got = got.withColumn("task", F.spark_partition_id()).collect()
    assert len(got) == 18 and {r["value"] for r in got} == {2.0}
    assert len({(r["id"], r["task"]) for r in got}) == 9 and len({r["task"] for r in got}) > 1
