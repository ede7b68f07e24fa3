"""Satellite pixels: de-duplication, quality masks, resampling and regional extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.qa import band_selected, pixel_kept
from gridseries.operators.dedupe import drop_copies
from gridseries.operators.spatial import Grid

PIXEL_KEY = ["scene_id", "band", "cx", "cy"]


def unique_pixels(scene_pixels: DataFrame) -> DataFrame:
    """Scene pixel rows with exact copies removed (copies share scene, band and pixel)."""
    return drop_copies(scene_pixels, PIXEL_KEY)


def masked_pixels(pixels: DataFrame) -> DataFrame:
    """Each product's bands with its quality mask applied: ``kept`` and the value when kept."""
    rows = pixels.filter(band_selected("product", "band"))
    kept = pixel_kept("product", "qa")
    return rows.select(
        "product", "scene_id", "ts", "grid_id", "cx", "cy", "band",
        kept.alias("kept"),
        F.when(kept, F.col("value")).alias("value"),
    )


def coarsen(pixels: DataFrame, fine: Grid, coarse: Grid) -> DataFrame:
    """Aggregate pixels of ``fine`` to cells of ``coarse`` (same origin, integer ratio).

    One row per scene, band and coarse cell holding any fine pixel: mean of the non-NULL
    values (NULL if none), the number of fine pixels and of those with a value.
    """
    k = round(coarse.dx / fine.dx)
    if abs(coarse.dx - k * fine.dx) > 1e-9 * coarse.dx or abs(coarse.dy - k * fine.dy) > 1e-9 * coarse.dy:
        raise ValueError(f"{coarse.grid_id} is not an integer multiple of {fine.grid_id}")
    if abs(coarse.x0 - fine.x0) > 1e-9 or abs(coarse.y0 - fine.y0) > 1e-9:
        raise ValueError(f"{coarse.grid_id} and {fine.grid_id} do not share an origin")
    rows = pixels.filter(F.col("grid_id") == fine.grid_id)
    return rows.groupBy(
        "product", "scene_id", "band",
        F.floor(F.col("cx") / k).cast("int").alias("cx"),
        F.floor(F.col("cy") / k).cast("int").alias("cy"),
    ).agg(
        F.avg("value").alias("value"),
        F.count("*").alias("pixels"),
        F.count("value").alias("valid"),
    )
