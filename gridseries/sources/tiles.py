"""Decoded raster tiles -> one row per cell and layer.

A tile row holds a block of ``nrows x ncols`` cells of one layer, row-major, starting at grid
cell ``(cx0, cy0)``. Exploding with ``posexplode`` keeps the work in the JVM; the cell's
position follows from the array index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.dates import layer_name_date
from gridseries.functions.names import daily_variable, file_stem, underscore_token
from gridseries.session import deal


BLOCK = ["grid_id", "cx0", "cy0", "ncols", "nrows"]
#: A month of one block of cells, whose days lie in one task (see ``gather_months``).
BLOCK_MONTH = ["variable", "month", "grid_id", "cx0", "cy0"]
#: Cells that one task unpacks, 32 MB of values.
TASK_CELLS = 4_000_000


def count_cells(tiles: DataFrame) -> int:
    """Number of cells in all ``tiles``, from their headers."""
    return tiles.agg(F.sum(F.col("ncols").cast("long") * F.col("nrows"))).first()[0] or 0


def crop_tiles(tiles: DataFrame, cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Keep the tiles that hold any of ``cells`` (grid_id, cx, cy) and add ``inside``, the positions
    of those cells in the tile's values.

    The same blocks of cells come again in every layer and file, so their list is short, and tiles
    are filtered by it before their values are read. It is taken from ``headers``, the tiles as they
    lie on disk, if those are cheaper to scan.
    """
    blocks = (tiles if headers is None else headers).select(*BLOCK).distinct()
    blocks = blocks.withColumn("i", F.explode(F.expr("sequence(0, ncols * nrows - 1)")))
    place = {"cx": F.expr("cast(cx0 + i % ncols as int)"), "cy": F.expr("cast(cy0 + i div ncols as int)")}
    held = blocks.withColumns(place).join(cells.select("grid_id", "cx", "cy"), ["grid_id", "cx", "cy"])
    return tiles.join(held.groupBy(*BLOCK).agg(F.collect_set("i").alias("inside")), BLOCK)


def explode_cells(tiles: DataFrame, keep: list[str]) -> DataFrame:
    """One row per cell of every tile: ``keep`` columns, grid_id, cx, cy, value. Of cropped tiles
    (see ``crop_tiles``) only the cells inside.

    A value equal to the tile's nodata sentinel, or NaN, becomes NULL, so a missing cell keeps
    its row: an absent row and a missing value mean different things downstream.
    """
    block = [*dict.fromkeys([*keep, "grid_id", "cx0", "cy0", "ncols", "nodata"])]
    if "inside" in tiles.columns:
        inside = F.transform("inside", lambda i: F.struct(i.alias("i"), F.get("cell_values", i).alias("raw")))
        cells = tiles.select(*block, F.inline(inside))
    else:
        cells = tiles.select(*block, F.posexplode("cell_values").alias("i", "raw"))
    missing = F.isnan("raw") | (F.col("raw") == F.col("nodata"))
    return cells.select(
        *keep,
        "grid_id",
        (F.col("cx0") + F.col("i") % F.col("ncols")).cast("int").alias("cx"),
        (F.col("cy0") + F.expr("i div ncols")).cast("int").alias("cy"),
        F.when(missing, F.lit(None).cast("double")).otherwise(F.col("raw")).alias("value"),
    )


def daily_tile_layers(daily_tiles: DataFrame, nc_only: bool = True) -> DataFrame:
    """Daily tiles labelled with variable and date, copies included.

    ``nc_only`` keeps files whose path ends in '.nc' (partial downloads are skipped).
    """
    tiles = daily_tiles
    if nc_only:
        tiles = tiles.filter(F.col("source_path").endswith(".nc"))
    return tiles.withColumn("variable", daily_variable("source_path")).withColumn(
        "date", layer_name_date("layer_name")
    )


def gather_months(tiles: DataFrame, size: int) -> DataFrame:
    """Labelled daily tiles, ``size`` cells in all, without copies. The days of a month of one block of
    cells lie in one task, so that sums over them are small before they are sent on."""
    dealt = deal(tiles.withColumn("month", F.trunc("date", "month")), size, TASK_CELLS, *BLOCK_MONTH)
    return dealt.dropDuplicates([*BLOCK_MONTH, "tile_id"])


def gather_cells(parts: DataFrame, daily_tiles: DataFrame, *cell: str) -> DataFrame:
    """Send what was found for each ``BLOCK_MONTH`` and cell of ``daily_tiles`` on by ``cell``, so that
    overlapping blocks can be merged. The number of tasks grows with the tiles: these rows are so small
    once compressed that Spark would leave most of them to a few tasks."""
    return deal(parts, count_cells(daily_tiles), TASK_CELLS, *cell)


def daily_cells(
    daily_tiles: DataFrame, nc_only: bool = True, within: DataFrame | None = None, months: DataFrame | None = None
) -> DataFrame:
    """One row per daily file, layer and cell with variable, date and value (NULL if missing).

    ``within`` (grid_id, cx, cy) names the cells that are wanted, ``months`` (variable, date) the
    months; other tiles are left out before their values are read.

    Rows also carry the month and corner of their block: groups by ``BLOCK_MONTH`` and cell need no shuffle.
    """
    tiles = daily_tile_layers(daily_tiles, nc_only)
    if months is not None:
        month = F.struct("variable", F.trunc("date", "month").alias("date"))
        wanted = months.select(F.struct("variable", "date").alias("month"))
        tiles = tiles.withColumn("month", month).join(wanted, "month", "left_semi").drop("month")
    if within is not None:
        tiles = crop_tiles(tiles, within, daily_tiles)
    tiles = gather_months(tiles, count_cells(daily_tiles))
    return explode_cells(tiles, ["source_path", "layer", "variable", "date", "month", "cx0", "cy0"])


def model_tile_layers(model_tiles: DataFrame) -> DataFrame:
    """Model tiles labelled with model, scenario and variable from the file name and a date."""
    stem = file_stem("source_path")
    return (
        model_tiles.withColumn("model", underscore_token(stem, 1))
        .withColumn("scenario", underscore_token(stem, 2))
        .withColumn("variable", underscore_token(stem, 4))
        .withColumn("date", F.try_to_date("layer_time", "yyyy-MM-dd"))
    )


def model_cells(model_tiles: DataFrame) -> DataFrame:
    """One row per model file, layer and cell, labelled with model, scenario and variable."""
    tiles = model_tile_layers(model_tiles)
    return explode_cells(tiles, ["source_path", "layer", "model", "scenario", "variable", "date"])
