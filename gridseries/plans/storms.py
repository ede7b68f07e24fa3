"""Heavy-rain storms in the daily grids: connected wet cells followed from day to day.

Plan: tile scan -> explode -> wet cells only -> one shuffle by grid row and day, which merges wet
neighbours into runs -> runs that touch, in the next row or on the next day, become edges -> connected
components -> one aggregate per storm. Runs keep the graph small, since rain falls in wide patches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.functions.dates import layer_name_date
from gridseries.functions.names import daily_variable
from gridseries.operators.components import connected_components
from gridseries.session import read_table, stash
from gridseries.sources.tiles import explode_cells

# Millimetres a day from which a cell counts as wet.
HEAVY_RAIN = 10.0
ROW = ["grid_id", "date", "cy"]


def wet_runs(cells: DataFrame) -> DataFrame:
    """Runs of neighbouring cells in one grid row on one day, from wet cells (grid_id, date, cx, cy, value).

    Of several values for a cell and day the greatest counts.
    """
    once = cells.repartition(*ROW).groupBy(*ROW, "cx").agg(F.max("value").alias("value"))
    # Along a run, a cell's column and its position in the row grow alike.
    run = F.col("cx") - F.row_number().over(Window.partitionBy(*ROW).orderBy("cx"))
    return once.withColumn("run", run).groupBy(*ROW, "run").agg(
        F.min("cx").alias("first"), F.max("cx").alias("last"), F.sum("value").alias("rain"), F.max("value").alias("peak")
    ).drop("run")


def touching_runs(runs: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of runs that share a column in adjacent rows, or in one row on adjacent days."""
    before = F.array(
        F.struct("date", (F.col("cy") - 1).alias("cy")), F.struct(F.date_sub("date", 1).alias("date"), F.col("cy").alias("cy"))
    )
    later = runs.select("grid_id", F.col("run_id").alias("b"), F.col("first").alias("from"), F.col("last").alias("to"), F.inline(before))
    pairs = runs.join(later, ROW).filter((F.col("from") <= F.col("last")) & (F.col("to") >= F.col("first")))
    return pairs.select(F.col("run_id").alias("a"), "b")


def storms(cells: DataFrame) -> DataFrame:
    """One row per storm: wet cells joined by a common side on one day or by the same place on the next.

    ``cx`` and ``cy`` name its northernmost, then westernmost cell on the first day. ``cells`` counts
    places, ``cell_days`` places and days.
    """
    runs = stash(wet_runs(cells).withColumn("run_id", F.monotonically_increasing_id()), "wet-runs")
    found = connected_components(touching_runs(runs)).withColumnRenamed("node", "run_id")
    runs = runs.join(found, "run_id", "left").withColumn("storm", F.coalesce("component", "run_id"))
    # Columns of the row that no earlier run of the storm has covered.
    before = Window.partitionBy("storm", "cy").orderBy("first", "last", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("first") - 1
    new = F.greatest(F.col("last") - F.greatest(F.coalesce(F.max("last").over(before), start), start), F.lit(0))
    out = runs.withColumn("new", new).groupBy("storm").agg(
        F.min("grid_id").alias("grid_id"), F.min(F.struct("date", "cy", "first")).alias("start"), F.max("date").alias("end_date"),
        F.sum("new").cast("long").alias("cells"), F.sum(F.col("last") - start).cast("long").alias("cell_days"),
        F.sum("rain").alias("rain"), F.max("peak").alias("peak"),
    )
    return out.select(
        "grid_id", F.col("start.date").alias("start_date"), F.col("start.first").alias("cx"), F.col("start.cy").alias("cy"),
        "end_date", "cells", "cell_days", "rain", "peak",
    )


def rain_storms(spark: SparkSession, tables_dir: str, threshold: float = HEAVY_RAIN) -> DataFrame:
    """Catalogue of all storms in the daily rain grids, with their extent, duration and rainfall."""
    tiles = read_table(spark, tables_dir, "daily_tiles").filter(F.col("source_path").endswith(".nc") & (daily_variable("source_path") == "pr"))
    cells = explode_cells(tiles.withColumn("date", layer_name_date("layer_name")), ["date"])
    return storms(cells.filter(F.col("value") >= threshold))
