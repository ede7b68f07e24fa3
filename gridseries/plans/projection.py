"""Monthly model projections -> per-region monthly means.

Dates stay as in the layers: there is no temporal rollup. Plan: tile scan (decoys dropped by
path, tiles outside all zones by their position) -> shuffle by file and layer -> explode of the cells
inside -> equi-join to the centre membership of the projection grid -> aggregate by file, layer and
zone -> drop empty means -> round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions.dates import strict_date
from gridseries.functions.names import file_stem, underscore_token
from gridseries.operators.spatial import load_grids
from gridseries.operators.store import SeriesStore
from gridseries.plans.regions import membership_for, zone_names, zoned_regions
from gridseries.operators.joins import join_null_safe
from gridseries.session import deal, read_table, run_dir, stash
from gridseries.sources.regions import home_state
from gridseries.sources.tiles import count_cells, crop_tiles, model_cells

# Paths skipped by the projection job: metadata files and derived ensemble products.
EXCLUDED_PATH_PARTS = (".json", "/derived")
#: Cells that one task reduces to means; small zones give nearly as many means as cells.
TASK_CELLS = 1_000_000


def selected_model_files(path) -> "F.Column":
    col = F.col(path) if isinstance(path, str) else path
    keep = F.lit(True)
    for part in EXCLUDED_PATH_PARTS:
        keep = keep & ~col.contains(part)
    return keep


def projection_means(
    model_tiles: DataFrame, region_shapes: DataFrame, grid_specs: DataFrame, state: str | None
) -> DataFrame:
    """Per source file, layer and zone: mean of member cells' values, rounded half-even to 3
    decimals; zones without a value are left out."""
    tiles = model_tiles.filter(selected_model_files("source_path"))
    zone_cols = ["region_type", "id"]
    regions = zoned_regions(region_shapes, "projection", state)
    grid_ids = [r[0] for r in tiles.select("grid_id").distinct().collect()]
    grids = load_grids(grid_specs)
    members = membership_for(regions, zone_cols, [grids[g] for g in sorted(grid_ids)])
    # Named here, where rows are few, and not when every layer has its own.
    members = stash(join_null_safe(members, zone_names(regions, zone_cols), zone_cols, "left"), "members")
    # A layer's cells lie in one task, so that its means are complete there.
    layers = deal(crop_tiles(tiles, members), count_cells(tiles), TASK_CELLS, "source_path", "layer")
    cells = model_cells(layers).filter(F.col("value").isNotNull())
    joined = cells.join(members, ["grid_id", "cx", "cy"])
    means = joined.groupBy(
        "source_path", "layer", "model", "scenario", "variable", "date", *zone_cols, "name"
    ).agg(F.avg("value").alias("value"))
    return means.filter(F.col("value").isNotNull()).select(
        "model", "scenario", "variable", "name", "date",
        F.bround("value", 3).alias("value"),
        "id", "region_type",
        F.col("source_path").alias("source_file"),
    )


def projection_rows(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """``projection_means`` of the tables, with counties of ``state`` (default: the home state)."""
    tiles, shapes, specs = (read_table(spark, tables_dir, t) for t in ("model_tiles", "region_shapes", "grid_specs"))
    return projection_means(tiles, shapes, specs, home_state(shapes) if state is None else state)


def projection_series(
    spark: SparkSession, tables_dir: str, state: str | None = None, store: SeriesStore | None = None
) -> DataFrame:
    """Monthly projection means per region; counties of ``state`` (default: the layer's home
    state, that of the county with the smallest id).

    Published as ``{region_type}.csv`` per region kind and appended to ``future.{region_type}``
    of ``store`` unless a key repeats or is already stored. Without a store, a new one is seeded
    from the stored series."""
    from gridseries.plans.publish import PROJECTION_CSV, fresh_store, publish, record_tables

    rows = projection_rows(spark, tables_dir, state)
    store = store or fresh_store(spark, tables_dir, "projection-series")
    out, outcome = publish(rows, "future", store, run_dir(spark, "projection-export"), lambda k: f"{k}.csv", PROJECTION_CSV)
    record_tables(store, "projection_series", "future", outcome)
    return out


def model_cell_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model file exploded to one row per cell and month."""
    tiles = read_table(spark, tables_dir, "model_tiles")
    return model_cells(tiles).select(
        "source_path", "layer", "model", "scenario", "variable", "date", "grid_id", "cx", "cy", "value"
    )


def model_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model files with model, scenario, member and variable parsed from their names."""
    tiles = read_table(spark, tables_dir, "model_tiles")
    files = tiles.groupBy("source_path").agg(F.count_distinct("layer").alias("layers"))
    stem = file_stem("source_path")
    return files.select(
        "source_path",
        stem.alias("stem"),
        underscore_token(stem, 1).alias("model"),
        underscore_token(stem, 2).alias("scenario"),
        underscore_token(stem, 3).alias("member"),
        underscore_token(stem, 4).alias("variable"),
        F.greatest(F.size(F.split(stem, "_")) - 4, F.lit(0)).cast("int").alias("extra_tokens"),
        selected_model_files("source_path").alias("selected"),
        "layers",
    )


def projection_layer_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model layer's time as a date; times that are not calendar dates are flagged."""
    tiles = read_table(spark, tables_dir, "model_tiles")
    layers = tiles.select("source_path", "layer", "layer_time").distinct()
    return layers.withColumn("date", strict_date("layer_time")).withColumn(
        "valid", F.col("date").isNotNull()
    )
