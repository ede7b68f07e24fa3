"""Reductions in space: cell values to one value per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.operators.temporal import reducer

CELL = ["grid_id", "cx", "cy"]


def zonal_reduce(
    cell_values: DataFrame,
    membership: DataFrame,
    zone_cols: list[str],
    dims: list[str],
    space_reducer="mean",
) -> DataFrame:
    """Reduce member cells' non-NULL values per zone and dims (NULL when none).

    ``membership`` holds zone_cols + grid_id, cx, cy, one row per zone and cell. The join is
    an equi-join on the cell; Spark broadcasts the membership when it is small and
    shuffles both sides otherwise.
    """
    joined = cell_values.join(membership, CELL)
    fn = reducer(space_reducer)
    return joined.groupBy(*zone_cols, *dims).agg(fn(F.col("value")).alias("value"))


def zonal_weighted_mean(
    cell_values: DataFrame, weights: DataFrame, zone_cols: list[str], dims: list[str]
) -> DataFrame:
    """sum(weight * value) / sum(weight) over cells with a value and weight > 0; NULL if none."""
    joined = cell_values.join(weights.filter(F.col("weight") > 0), CELL)
    valid_w = F.when(F.col("value").isNotNull(), F.col("weight"))
    agg = joined.groupBy(*zone_cols, *dims).agg(
        F.sum(F.col("weight") * F.col("value")).alias("wv"), F.sum(valid_w).alias("w")
    )
    return agg.select(
        *zone_cols, *dims, F.when(F.col("w") > 0, F.col("wv") / F.col("w")).alias("value")
    )
