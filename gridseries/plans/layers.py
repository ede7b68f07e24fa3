"""Region-layer jobs: reprojection, selection, ids, membership, weights and checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions.names import slug_all_apostrophes, slug_first_apostrophe, tribal_token_id
from gridseries.operators.joins import join_null_safe
from gridseries.operators.spatial import centre_membership, centre_spans, coverage_weights, crop_window, load_grids
from gridseries.session import read_table, run_dir
from gridseries.sources.regions import LAEA_US, LONLAT, county_vertices_lonlat, home_state, regions_lonlat

# Grid used by the membership and weight jobs when none is named: the daily history grid.
DEFAULT_GRID = "gridmet_4km"
# Longest text the series tables accept.
MAX_TEXT = 64
ZONE = ["region_type", "feature_id"]
# Cells along one side of the blocks over which covered areas are summed.
MOST_BLOCK_CELLS = 32


def _shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_shapes")


def regions_in_lonlat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All region layers in lon/lat with bounding boxes, one row per feature."""
    return regions_lonlat(_shapes(spark, tables_dir))


def reproject_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every county vertex converted from the equal-area system to lon/lat."""
    return county_vertices_lonlat(_shapes(spark, tables_dir))


def select_counties(region_shapes: DataFrame, state: str) -> DataFrame:
    """One state's counties with the id and name columns the series tables use."""
    return region_shapes.filter(
        (F.col("layer") == "county") & (F.col("state_name") == F.lit(state))
    ).select(F.col("feature_id").alias("id"), "name")


def county_select(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Counties of ``state`` (default: the home state, that of the county with the smallest id)."""
    shapes = _shapes(spark, tables_dir)
    return select_counties(shapes, state if state is not None else home_state(shapes))


def tribal_region_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three tribal id forms side by side: feature-id token, slug with the first or every
    apostrophe removed."""
    tribes = _shapes(spark, tables_dir).filter(F.col("layer") == "tribes")
    return tribes.select(
        "feature_id", "name",
        tribal_token_id("feature_id").alias("token_id"),
        slug_first_apostrophe("name").alias("slug_first"),
        slug_all_apostrophes("name").alias("slug_all"),
    )


def _grid(spark, tables_dir, grid_id):
    grids = load_grids(read_table(spark, tables_dir, "grid_specs"))
    if grid_id not in grids:
        raise ValueError(f"unknown grid {grid_id!r}; grids: {sorted(grids)}")
    return grids[grid_id]


def cell_region_membership(spark: SparkSession, tables_dir: str, grid_id: str = DEFAULT_GRID) -> DataFrame:
    """Cells whose centre lies inside each zone (layer and feature id), on one grid."""
    regions = regions_lonlat(_shapes(spark, tables_dir))
    return centre_membership(regions, ZONE, _grid(spark, tables_dir, grid_id))


def coverage_weight_table(spark: SparkSession, tables_dir: str, grid_id: str = DEFAULT_GRID) -> DataFrame:
    """Fraction of each cell's area inside each zone (layer and feature id), on one grid."""
    regions = regions_lonlat(_shapes(spark, tables_dir))
    return coverage_weights(regions, ZONE, _grid(spark, tables_dir, grid_id))


def crop_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layer and grid, the block of cells covering the layer's bounding box."""
    regions = regions_lonlat(_shapes(spark, tables_dir))
    out = None
    for g in load_grids(read_table(spark, tables_dir, "grid_specs")).values():
        w = crop_window(regions, g, ["region_type"])
        out = w if out is None else out.unionByName(w)
    return out


def region_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and grid: cells whose centre it holds and cell areas it covers.

    Cells are counted by the length of their runs in each grid row, never listed. The covered area is
    summed over coarse blocks of cells that fill the same grid, and then counted in cells.
    """
    regions = regions_lonlat(_shapes(spark, tables_dir))
    grids = list(load_grids(read_table(spark, tables_dir, "grid_specs")).values())
    counts = None
    for g in grids:
        length = F.col("cx_hi") - F.col("cx_lo") + 1
        c = centre_spans(regions, ZONE, g).groupBy(*ZONE).agg(F.sum(length).alias("centre_cells"))
        n = max(k for k in range(1, MOST_BLOCK_CELLS + 1) if g.nx % k == 0 and g.ny % k == 0)
        blocks = replace(g, dx=g.dx * n, dy=g.dy * n, nx=g.nx // n, ny=g.ny // n)
        w = coverage_weights(regions, ZONE, blocks).groupBy(*ZONE).agg((F.sum("weight") * n * n).alias("covered_cells"))
        both = join_null_safe(c, w, ZONE, "full").withColumn("grid_id", F.lit(g.grid_id))
        counts = both if counts is None else counts.unionByName(both)
    zones = regions.select(*ZONE).distinct().withColumn(
        "grid_id", F.explode(F.array(*[F.lit(g.grid_id) for g in grids]))
    )
    out = join_null_safe(zones, counts, [*ZONE, "grid_id"], "left")
    return out.select(
        *ZONE, "grid_id",
        F.coalesce("centre_cells", F.lit(0)).cast("long").alias("centre_cells"),
        F.coalesce("covered_cells", F.lit(0.0)).alias("covered_cells"),
    )


def duplicate_region_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names carried by two or more distinct ids in one layer."""
    shapes = _shapes(spark, tables_dir).filter(F.col("name").isNotNull())
    agg = shapes.groupBy(F.col("layer").alias("region_type"), "name").agg(
        F.sort_array(F.collect_set("feature_id")).alias("ids"),
        F.count("*").alias("features"),
    )
    return agg.filter(F.size("ids") >= 2).select("region_type", "name", "ids", "features")


def with_issues(region_shapes: DataFrame) -> DataFrame:
    """Add ``issues``, an array of what is wrong with each feature."""
    rings = "flatten(coalesce(geometry, array()))"
    shared = region_shapes.filter(F.col("feature_id").isNotNull()).groupBy("layer", "feature_id").agg(
        (F.count("*") > 1).alias("shared")
    )
    s = region_shapes.join(shared, ["layer", "feature_id"], "left")
    issues = F.filter(
        F.array(
            F.when(F.col("feature_id").isNull(), F.lit("null_id")),
            F.when(F.coalesce("shared", F.lit(False)), F.lit("shared_id")),
            F.when(F.col("name").isNull(), F.lit("null_name")),
            F.when(F.char_length("name") > MAX_TEXT, F.lit("long_name")),
            F.when(F.col("name").rlike(r"^\s|\s$"), F.lit("padded_name")),
            F.when(
                F.expr(f"exists({rings}, r -> NOT (try_element_at(r, 1) <=> try_element_at(r, -1)))"),
                F.lit("open_ring"),
            ),
            F.when(F.expr(f"exists({rings}, r -> size(r) < 4)"), F.lit("short_ring")),
            F.when(~F.col("crs").isin(LONLAT, LAEA_US), F.lit("unknown_crs")),
            F.when(F.col("geometry").isNull() | (F.size("geometry") == 0), F.lit("empty_geometry")),
        ),
        lambda x: x.isNotNull(),
    )
    return s.withColumn("issues", issues).drop("shared")


# Issues that do not stop a feature from being used.
TOLERATED_ISSUES = ("shared_id", "padded_name")


def region_shape_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues of the region layers, counted per layer, id, name and issue.

    A run folder receives the features that carry a blocking issue, with all their issues. Sound
    features stay usable, even if they share layer, id and name with one of those.
    """
    checked = with_issues(_shapes(spark, tables_dir))
    tolerated = F.array(*[F.lit(x) for x in TOLERATED_ISSUES])
    checked.filter(F.size(F.array_except("issues", tolerated)) > 0).write.parquet(run_dir(spark, "region-quarantine"))
    issues = checked.select(F.col("layer").alias("region_type"), "feature_id", "name", F.explode("issues").alias("issue"))
    return issues.groupBy("region_type", "feature_id", "name", "issue").agg(F.count("*").alias("features"))
