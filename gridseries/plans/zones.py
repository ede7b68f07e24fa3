"""Zones as areas: region files loaded into one region table, and overlaps between layers.

A zone is everything inside any of its polygons. Areas are found cell by cell on a coarse grid, so
that large zones are the work of many tasks and polygons meet only those near them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions.planar import covered_share
from gridseries.operators.joins import join_null_safe
from gridseries.operators.spatial import Grid, coverage_weights, covered_cells, distinct_polygons, edges_in_cells
from gridseries.session import cut_lineage, read_table, run_dir
from gridseries.sources.geojson import parse_region_files, region_features
from gridseries.sources.regions import regions_lonlat

# Covers all longitudes and latitudes, also those counted on past the date line.
AREA_GRID = Grid("areas", -360.0, 180.0, 0.125, 0.125, 5760, 2880)
# Common areas up to this size, in square degrees, come from borders that don't quite match.
LEAST_OVERLAP = 1e-7
ZONE = ["region_type", "feature_id"]


def zone_summaries(features: DataFrame) -> DataFrame:
    """One row per region_type and id: smallest name, number of features, bounds and area.

    Features that share an id, or lack one, are one zone. Overlapping parts count once. Zones
    without any geometry have NULL bounds and area.
    """
    key = ["region_type", "id"]
    vertices = F.flatten(F.flatten("geometry"))
    bounds = [
        outer(inner(F.transform(vertices, lambda v: v[axis]))).alias(name)
        for name, outer, inner, axis in (
            ("xmin", F.min, F.array_min, 0), ("ymin", F.min, F.array_min, 1),
            ("xmax", F.max, F.array_max, 0), ("ymax", F.max, F.array_max, 1),
        )
    ]
    zones = features.groupBy(*key).agg(F.min("name").alias("name"), F.count("*").alias("features"), *bounds)
    areas = coverage_weights(features, key, AREA_GRID).groupBy(*key).agg(
        (F.sum("weight") * AREA_GRID.cell_area).alias("area")
    )
    area = F.when(F.col("xmin").isNotNull(), F.coalesce("area", F.lit(0.0)))
    return join_null_safe(zones, areas, key, "left").withColumn("area", area)


def region_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delivered GeoJSON region files into one region table, a row per zone.

    A run folder receives ``zones`` (the rows returned), ``polygons`` (each zone's polygons, one per
    row) and ``unreadable`` (files that are not a FeatureCollection, which add no zones).
    """
    files = parse_region_files(read_table(spark, tables_dir, "region_files"))
    path = run_dir(spark, "region-table")
    files.filter("parsed IS NULL").select("file_id", "file_name").write.parquet(f"{path}/unreadable")
    features = cut_lineage(region_features(files))
    polygons = features.select("region_type", "id", F.explode("geometry").alias("rings"))
    polygons.write.partitionBy("region_type").parquet(f"{path}/polygons")
    zone_summaries(features).write.parquet(f"{path}/zones")
    return spark.read.parquet(f"{path}/zones")


def _zone_cells(regions: DataFrame) -> DataFrame:
    """Cells of each zone with the covered share and, unless all is covered, the edges there."""
    cells = covered_cells(regions, ZONE, AREA_GRID)
    full = F.col("weight") >= 1 - 1e-9
    edges = edges_in_cells(cells.filter(~full), distinct_polygons(regions, ZONE), ZONE, AREA_GRID)
    edges = edges.withColumn("weight", covered_share(F.col("edges")))
    return cells.filter(full).drop("polygons").unionByName(edges, allowMissingColumns=True)


def zone_overlaps(regions: DataFrame) -> DataFrame:
    """Zones of different layers that overlap, and the share of the first that the second covers.

    ``regions`` has region_type, feature_id and geometry in lon/lat. Only zones that share a cell
    meet. Where both have a border in it, their common area is computed from the edges.
    """
    cells = cut_lineage(_zone_cells(regions))
    names = {c: f"other_{c}" for c in (*ZONE, "weight", "edges")}
    pairs = cells.join(cells.withColumnsRenamed(names), ["cx", "cy"]).filter("region_type < other_region_type")
    key = [*ZONE, "other_region_type", "other_feature_id"]
    borders = F.col("edges").isNotNull() & F.col("other_edges").isNotNull()
    simple = pairs.filter(~borders).select(*key, F.least("weight", "other_weight").alias("share"))
    exact = pairs.filter(borders).select(*key, covered_share(F.col("edges"), F.col("other_edges")).alias("share"))
    common = simple.unionByName(exact).groupBy(*key).agg((F.sum("share") * AREA_GRID.cell_area).alias("common"))
    common = common.filter(F.col("common") > LEAST_OVERLAP)

    swapped = common.select(*(F.col(a).alias(b) for a, b in zip(key[2:] + key[:2], key, strict=True)), "common")
    areas = cells.groupBy(*ZONE).agg((F.sum("weight") * AREA_GRID.cell_area).alias("area"))
    found = join_null_safe(common.unionByName(swapped), areas, ZONE)
    share = F.least(F.col("common") / F.col("area"), F.lit(1.0))
    return found.select(*ZONE, F.col("other_region_type").alias("other_type"), F.col("other_feature_id").alias("other_id"), share.alias("share"))


def region_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps between zones of different region layers, to carry figures from one to another."""
    return zone_overlaps(regions_lonlat(read_table(spark, tables_dir, "region_shapes")))
