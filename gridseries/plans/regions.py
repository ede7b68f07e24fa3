"""Region layers prepared for zonal jobs: lon/lat geometry plus a zone key per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.operators.spatial import Grid, centre_membership, coverage_weights
from gridseries.sources.regions import keep_state_counties, regions_lonlat, zone_id


def zoned_regions(region_shapes: DataFrame, id_rule: str, state: str | None = None) -> DataFrame:
    """Regions in lon/lat with ``id`` set by ``id_rule`` (see ``zone_id``); counties of other
    states dropped when ``state`` is given."""
    regions = keep_state_counties(regions_lonlat(region_shapes), state)
    return regions.withColumn("id", zone_id(id_rule))


def zone_names(regions: DataFrame, zone_cols: list[str]) -> DataFrame:
    """One row per zone with its smallest name (binary order)."""
    return regions.groupBy(*zone_cols).agg(F.min("name").alias("name"))


def membership_for(regions: DataFrame, zone_cols: list[str], grids: list[Grid]) -> DataFrame:
    """Centre membership of every zone on each of ``grids``, one row per zone and cell."""
    out = None
    for g in grids:
        m = centre_membership(regions, zone_cols, g)
        out = m if out is None else out.unionByName(m)
    return out


def weights_for(regions: DataFrame, zone_cols: list[str], grids: list[Grid]) -> DataFrame:
    """Coverage weights of every zone on each of ``grids``."""
    out = None
    for g in grids:
        w = coverage_weights(regions, zone_cols, g)
        out = w if out is None else out.unionByName(w)
    return out
