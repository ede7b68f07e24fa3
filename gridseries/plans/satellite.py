"""Satellite scenes: masks, inventories and coverage-weighted regional means.

Extraction plan: pixel scan -> copies removed -> mask -> equi-join to the per-feature coverage
weights of the product's grid (computed once from polygon edges) -> partial aggregate of
sum(w * v) and sum(w) by scene, band and feature -> shuffle -> final aggregate -> every
feature keeps a row per scene and band (NULL when fully masked).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions.dates import scene_date_text
from gridseries.functions.harmonize import nan_to_null, recode_variable, unit_factor
from gridseries.functions.names import region_loc, region_table
from gridseries.functions.qa import band_selected, mask_rule_text, pixel_kept, qa_bits, scale_m
from gridseries.operators.satellite import coarsen, masked_pixels, unique_pixels
from gridseries.operators.spatial import coverage_weights, load_grids
from gridseries.operators.temporal import satellite_monthly_rollup
from gridseries.session import cut_lineage, read_table
from gridseries.sources.regions import home_state, keep_state_counties, regions_lonlat, zone_id

# Products pooled into one vegetation-index product when rolled up.
VI_SENSORS = ("mod13", "myd13")
POOLED_VI = "mcd13"
# Monthly rows are kept before this date.
OBSERVATION_CUTOFF = "2021-01-01"
# Variables dropped before the monthly rollup.
EXCLUDED_VARIABLES = ("ltr",)


def masked_scene_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's bands with its quality mask applied; masked values become NULL."""
    px = unique_pixels(read_table(spark, tables_dir, "scene_pixels"))
    return masked_pixels(px).select("product", "scene_id", "ts", "cx", "cy", "band", "kept", "value")


def qa_mask_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scene: pixels, pixels kept, and pixels failing each quality field."""
    px = read_table(spark, tables_dir, "scene_pixels")
    pixels = px.groupBy("product", "scene_id", "ts", "cx", "cy").agg(F.max("qa").alias("qa"))
    masked = F.col("product").isin("mod16", "mod17", "mod13", "myd13")
    modis_et = F.col("product").isin("mod16", "mod17")
    vi = F.col("product").isin("mod13", "myd13")
    bad = (modis_et & (qa_bits("qa", 0, 0) != 0)) | (vi & (qa_bits("qa", 0, 1) != 0))
    cloudy = modis_et & (qa_bits("qa", 3, 4) != 0)
    return pixels.groupBy("product", "scene_id", "ts").agg(
        F.count("*").alias("pixels"),
        F.count_if(pixel_kept("product", "qa")).alias("kept_pixels"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("bad_quality"),
        F.count_if(F.coalesce(cloudy, F.lit(False))).alias("cloudy"),
        F.count_if(masked & F.col("qa").isNull()).alias("null_qa"),
    ).select("product", "scene_id", "ts", "pixels", "kept_pixels", "bad_quality", "cloudy", "null_qa")


# Expected composite start dates: (day of year of the first scene, days between scenes);
# the sequence restarts every 1 January.
COMPOSITE_CALENDAR = {
    "mod16": (1, 8),
    "mod17": (1, 8),
    "mod13": (1, 16),
    "myd13": (9, 16),
    "cover": (1, 366),
    "npp": (1, 366),
}


def scene_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: scenes present, time span, expected composite dates missing, widest scene."""
    px = read_table(spark, tables_dir, "scene_pixels")
    scenes = px.select("product", "scene_id", "ts").distinct()
    stats = scenes.groupBy("product").agg(
        F.count_distinct("scene_id").alias("scenes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    widths = (
        px.select("product", "scene_id", "cx", "cy").distinct()
        .groupBy("product", "scene_id").count()
        .groupBy("product").agg(F.max("count").alias("pixels_max"))
    )
    start = step = None
    for prod, (doy, days) in COMPOSITE_CALENDAR.items():
        start = F.when(F.col("product") == prod, F.lit(doy)) if start is None else start.when(F.col("product") == prod, F.lit(doy))
        step = F.when(F.col("product") == prod, F.lit(days)) if step is None else step.when(F.col("product") == prod, F.lit(days))
    years = stats.filter(start.isNotNull()).select(
        "product", "first_ts", "last_ts", start.alias("doy"), step.alias("step"),
        F.explode(F.sequence(F.year("first_ts"), F.year("last_ts"))).alias("year"),
    )
    expected = years.select(
        "product", "first_ts", "last_ts",
        F.explode(
            F.expr(
                "sequence(date_add(make_date(year, 1, 1), doy - 1), make_date(year, 12, 31), "
                "make_interval(0, 0, 0, step))"
            )
        ).alias("d"),
    ).filter(
        (F.col("d") >= F.to_date("first_ts")) & (F.col("d") <= F.to_date("last_ts"))
    )
    present = scenes.select("product", F.to_date("ts").alias("d")).distinct()
    missing = (
        expected.join(present, ["product", "d"], "left_anti")
        .groupBy("product").agg(F.count("*").alias("missing_dates"))
    )
    known = F.col("product").isin(list(COMPOSITE_CALENDAR))
    out = stats.join(missing, "product", "left").join(widths, "product", "left")
    return out.select(
        "product", "scenes", "first_ts", "last_ts",
        F.when(known, F.coalesce("missing_dates", F.lit(0))).cast("long").alias("missing_dates"),
        "pixels_max",
    )


# Fine rangeland grid and the coarser vegetation-index grid it is resampled to.
FINE_GRID = "rap_30m"
COARSE_GRID = "modis_500m"


def resample_grid(
    spark: SparkSession, tables_dir: str, fine: str = FINE_GRID, coarse: str = COARSE_GRID
) -> DataFrame:
    """Fine pixels aggregated to the coarser grid: mean of values, pixels and valid counts."""
    grids = load_grids(read_table(spark, tables_dir, "grid_specs"))
    px = read_table(spark, tables_dir, "scene_pixels").filter(F.col("grid_id") == fine)
    px = unique_pixels(px)
    return coarsen(px, grids[fine], grids[coarse]).select(
        "product", "scene_id", "band", "cx", "cy", "value", "pixels", "valid"
    )


def extraction_features(region_shapes: DataFrame, state: str | None) -> DataFrame:
    """One row per region feature with a stable key, its output id and file prefix.

    The key is assigned once and the small feature table is checkpointed, so repeated
    evaluation always sees the same keys.
    """
    regions = keep_state_counties(regions_lonlat(region_shapes), state)
    feats = regions.select(
        F.monotonically_increasing_id().alias("fkey"),
        region_loc("region_type").alias("region_type"),
        zone_id("satellite").alias("id"),
        "name", "geometry",
    )
    return cut_lineage(feats)


def extract_means(
    scene_pixels: DataFrame, region_shapes: DataFrame, grid_specs: DataFrame, state: str | None
) -> DataFrame:
    """Coverage-weighted mean per product, scene, feature and band, in raw units.

    Columns: region_type (county, huc, tribe, blm), product, ts, id, name, variable, value.
    """
    feats = extraction_features(region_shapes, state)
    grids = load_grids(grid_specs)
    px = masked_pixels(unique_pixels(scene_pixels))
    grid_ids = sorted(r[0] for r in px.select("grid_id").distinct().collect())
    weights = None
    for gid in grid_ids:
        w = coverage_weights(feats, ["fkey"], grids[gid])
        weights = w if weights is None else weights.unionByName(w)
    kept = px.filter(F.col("value").isNotNull())
    joined = kept.join(weights, ["grid_id", "cx", "cy"])
    sums = joined.groupBy("product", "scene_id", "band", "fkey").agg(
        F.sum(F.col("weight") * F.col("value")).alias("wv"), F.sum("weight").alias("w")
    )
    # Every feature keeps a row for every scene and band of its grid, even when no kept
    # pixel overlaps it; the grid id is the join key of the feature list and the band list.
    bands = px.select("product", "scene_id", "ts", "band", "grid_id").distinct()
    feat_grid = feats.select("fkey", "region_type", "id", "name").withColumn(
        "grid_id", F.explode(F.array(*[F.lit(g) for g in grid_ids]))
    )
    frame = bands.join(feat_grid, "grid_id")
    out = frame.join(sums, ["product", "scene_id", "band", "fkey"], "left")
    return out.select(
        "region_type", "product", "ts", "id", "name",
        F.col("band").alias("variable"),
        F.when(F.col("w") > 0, F.col("wv") / F.col("w")).alias("value"),
    )


def _state_and_tables(spark, tables_dir, state):
    shapes = read_table(spark, tables_dir, "region_shapes")
    if state is None:
        state = home_state(shapes)
    return shapes, state


def satellite_extract(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Coverage-weighted regional means of every product and region kind, in raw units,
    written as one ``{region_type}_{product}.csv`` dataset per pair (date, id, name,
    variable, value)."""
    from gridseries.plans.publish import write_partitioned_csv
    from gridseries.session import run_dir

    shapes, state = _state_and_tables(spark, tables_dir, state)
    means = extract_means(
        read_table(spark, tables_dir, "scene_pixels"), shapes, read_table(spark, tables_dir, "grid_specs"), state
    )
    rows = cut_lineage(means.select(
        "region_type", "product", scene_date_text("ts").alias("date"), "id", "name", "variable", "value"
    ))
    named = rows.withColumn("out_name", F.concat("region_type", F.lit("_"), "product", F.lit(".csv")))
    write_partitioned_csv(named, run_dir(spark, "satellite-extract"), "out_name", ["date", "id", "name", "variable", "value"])
    return rows


def harmonize(rows: DataFrame) -> DataFrame:
    """Recode, rescale and filter regional rows (``variable``, ``value``, ``date``) into
    physical units: renames, then lower case; unit factor; NaN to NULL; ltr and dates from
    the cutoff dropped, as are rows without a variable or date."""
    out = rows.withColumn("variable", recode_variable("variable")).withColumn(
        "value", nan_to_null(F.col("value")) * unit_factor("variable")
    )
    return out.filter(
        F.col("variable").isNotNull()
        & F.col("date").isNotNull()
        & ~F.col("variable").isin(list(EXCLUDED_VARIABLES))
        & (F.col("date") < F.lit(OBSERVATION_CUTOFF).cast("date"))
    )


def satellite_series_direct(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Scenes straight to monthly regional series in physical units (no staged files)."""
    shapes, state = _state_and_tables(spark, tables_dir, state)
    means = extract_means(
        read_table(spark, tables_dir, "scene_pixels"), shapes, read_table(spark, tables_dir, "grid_specs"), state
    )
    rows = means.select(
        region_table("region_type").alias("region_type"),
        "id", "name", "variable", "value",
        F.to_date("ts").alias("date"),
    )
    monthly = satellite_monthly_rollup(harmonize(rows), ["region_type", "name", "id"])
    return monthly.select("region_type", "name", "id", "variable", "date", "value")


def extraction_job_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product crossed with every region kind, with pixel scale and output file name.

    The region kinds are a handful of layer names; they travel as a literal array.
    """
    products = read_table(spark, tables_dir, "scene_pixels").select("product").distinct()
    layers = sorted(
        r[0] for r in read_table(spark, tables_dir, "region_shapes").select("layer").distinct().collect()
    )
    jobs = products.withColumn("layer", F.explode(F.array(*[F.lit(x) for x in layers])))
    loc = region_loc("layer")
    return jobs.select(
        "product",
        loc.alias("loc"),
        scale_m("product").cast("int").alias("resolution_m"),
        F.concat(loc, F.lit("_"), F.col("product"), F.lit(".csv")).alias("out_name"),
        mask_rule_text("product").alias("mask_rule"),
    )


# Rank accuracy of the approximate medians: error at most n / 10000 ranks.
MEDIAN_ACCURACY = 10000


def approx_scene_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of each band's kept pixel values per scene."""
    px = unique_pixels(read_table(spark, tables_dir, "scene_pixels"))
    kept = px.filter(pixel_kept("product", "qa") & F.col("value").isNotNull())
    return kept.groupBy("product", "scene_id", "band").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("median"),
    )


def monthly_composite(scene_pixels: DataFrame, keep: Column | None = None) -> DataFrame:
    """Median of each pixel's kept values per calendar month; both vegetation sensors pool.

    ``keep`` is the cleaning rule: a condition on the columns of ``scene_pixels``, by default the
    product's quality mask. NULL counts as not kept. Exact copies of a row count once. A pixel's
    rows of one month meet in one group, which holds no more rows than the month has scenes.
    """
    keep = pixel_kept("product", "qa") if keep is None else F.coalesce(keep, F.lit(False))
    good = keep & F.col("value").isNotNull() & ~F.isnan("value")
    rows = scene_pixels.filter(band_selected("product", "band")).select(
        F.when(F.col("product").isin(*VI_SENSORS), POOLED_VI).otherwise(F.col("product")).alias("pooled"),
        "grid_id", "cx", "cy", "band", F.trunc("ts", "month").alias("date"),
        F.struct("product", "scene_id", "ts", "qa", F.when(good, F.col("value")).alias("value")).alias("row"),
    )
    months = rows.groupBy(F.col("pooled").alias("product"), "grid_id", "cx", "cy", "band", "date").agg(F.collect_set("row").alias("rows"))
    values = F.array_sort(F.filter(F.col("rows")["value"], lambda v: v.isNotNull()))
    months = months.withColumn("values", values).withColumn("scenes", F.size("values"))
    low, high = (F.get("values", F.floor((F.col("scenes") - k) / 2).cast("int")) for k in (1, 0))
    return months.select("product", "grid_id", "cx", "cy", "band", "date", F.col("scenes").cast("long").alias("scenes"), ((low + high) / 2).alias("value"))


def monthly_pixel_composite(spark: SparkSession, tables_dir: str, keep: Column | None = None) -> DataFrame:
    """Clean monthly images from all satellite scenes, with a cleaning rule of the caller's choice."""
    return monthly_composite(read_table(spark, tables_dir, "scene_pixels"), keep)


# Expected-result SQL (DuckDB dialect) stating what the masking and summary jobs return.
MASKED_SCENE_PIXELS_SQL = """
WITH p AS (SELECT DISTINCT * FROM scene_pixels),
k AS (
  SELECT *, CASE WHEN product IN ('mod16', 'mod17') THEN coalesce((qa & 25) = 0, false)
                 WHEN product IN ('mod13', 'myd13') THEN coalesce((qa & 3) = 0, false)
                 ELSE true END AS kept
  FROM p
  WHERE CASE WHEN product = 'mod16' THEN band IN ('ET', 'PET') WHEN product = 'mod17' THEN band = 'Gpp'
             WHEN product IN ('mod13', 'myd13') THEN band IN ('NDVI', 'EVI') ELSE true END
)
SELECT product, scene_id, ts, cx, cy, band, kept, CASE WHEN kept THEN value END AS value FROM k
"""

QA_MASK_SUMMARY_SQL = """
WITH px AS (SELECT product, scene_id, ts, cx, cy, max(qa) AS qa FROM scene_pixels GROUP BY ALL)
SELECT product, scene_id, ts, count(*) AS pixels,
       count(*) FILTER (WHERE CASE WHEN product IN ('mod16', 'mod17') THEN coalesce((qa & 25) = 0, false)
                                   WHEN product IN ('mod13', 'myd13') THEN coalesce((qa & 3) = 0, false) ELSE true END) AS kept_pixels,
       count(*) FILTER (WHERE (product IN ('mod16', 'mod17') AND (qa & 1) <> 0)
                           OR (product IN ('mod13', 'myd13') AND (qa & 3) <> 0)) AS bad_quality,
       count(*) FILTER (WHERE product IN ('mod16', 'mod17') AND ((qa >> 3) & 3) <> 0) AS cloudy,
       count(*) FILTER (WHERE product IN ('mod16', 'mod17', 'mod13', 'myd13') AND qa IS NULL) AS null_qa
FROM px GROUP BY product, scene_id, ts
"""

MONTHLY_PIXEL_COMPOSITE_SQL = """
WITH k AS (
  SELECT CASE WHEN product IN ('mod13', 'myd13') THEN 'mcd13' ELSE product END AS product, grid_id, cx, cy, band,
         date_trunc('month', ts)::DATE AS date,
         CASE WHEN NOT isnan(value) AND
                   CASE WHEN product IN ('mod16', 'mod17') THEN coalesce((qa & 25) = 0, false)
                        WHEN product IN ('mod13', 'myd13') THEN coalesce((qa & 3) = 0, false) ELSE true END THEN value END AS value
  FROM (SELECT DISTINCT * FROM scene_pixels)
  WHERE CASE WHEN product = 'mod16' THEN band IN ('ET', 'PET') WHEN product = 'mod17' THEN band = 'Gpp'
             WHEN product IN ('mod13', 'myd13') THEN band IN ('NDVI', 'EVI') ELSE true END
)
SELECT product, grid_id, cx, cy, band, date, count(value) AS scenes, median(value) AS value FROM k GROUP BY ALL
"""
