"""Gridded daily history -> monthly regional series.

Order of steps: time first, then space. Each cell's month is rolled up from its days (a
missing day voids the month), then the month is averaged over the zone's member cells.

Plan: tile scan (filtered to '.nc' and to blocks that hold cells of a zone) -> shuffle by block and
month, copies removed -> explode of those cells -> partial aggregate by cell and month -> shuffle -> final aggregate ->
equi-join to the per-grid membership (computed from polygon edges) -> partial aggregate by zone ->
shuffle -> final aggregate -> pad zones without data -> attach zone names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions.dates import layer_name_date
from gridseries.functions.names import daily_variable
from gridseries.operators.joins import join_null_safe
from gridseries.operators.spatial import load_grids
from gridseries.operators.store import SeriesStore
from gridseries.operators.temporal import cell_monthly, day_bits
from gridseries.operators.zonal import zonal_reduce, zonal_weighted_mean
from gridseries.plans.regions import membership_for, weights_for, zone_names, zoned_regions
from gridseries.session import cut_lineage, read_table, run_dir, stash
from gridseries.sources.tiles import BLOCK_MONTH, daily_cells, gather_cells


def _layer_dates(daily_tiles: DataFrame) -> DataFrame:
    """Variable and date of every layer of the '.nc' files, from tile headers."""
    nc = daily_tiles.filter(F.col("source_path").endswith(".nc"))
    return nc.select(
        daily_variable("source_path").alias("variable"),
        layer_name_date("layer_name").alias("date"),
    )


def _grids_of(cells_source: DataFrame, grid_specs: DataFrame):
    """Grids that the tiles use; a few ids through the driver."""
    ids = [r[0] for r in cells_source.select("grid_id").distinct().collect()]
    grids = load_grids(grid_specs)
    missing = [i for i in ids if i not in grids]
    if missing:
        raise ValueError(f"tiles use grids missing from grid_specs: {missing}")
    return [grids[i] for i in sorted(ids)]


def with_each(zones: DataFrame, times: DataFrame) -> DataFrame:
    """Every zone with every row of ``times``, a list of variables and dates that the calendar bounds."""
    listed = times.groupBy().agg(F.collect_set(F.struct(*times.columns)).alias("x"))  # one row
    return zones.join(F.broadcast(listed)).withColumn("x", F.explode("x")).select(*zones.columns, "x.*")


def zone_months(regions: DataFrame, daily_tiles: DataFrame, zone_cols: list[str]) -> DataFrame:
    """Every zone, with its name, and every variable and month that some layer of a '.nc' file falls
    in. Taken from the tile headers, so that no cell arrays are read and copies don't matter."""
    zones = regions.select(*zone_cols).distinct() if "name" in zone_cols else zone_names(regions, zone_cols)
    return with_each(zones, _layer_dates(daily_tiles).select("variable", F.trunc("date", "month").alias("date")).distinct())


def gridded_history(
    daily_tiles: DataFrame,
    region_shapes: DataFrame,
    grid_specs: DataFrame,
    zone_by: str = "id",
    time_reducer=None,
    space_reducer="mean",
    weighted: bool = False,
    months: DataFrame | None = None,
) -> DataFrame:
    """Monthly value per zone, variable and month present in the daily files.

    zone_by      'id' (zones keyed by region_type and id; tribal ids are name slugs with every
                 apostrophe removed) or 'name' (same-named regions of a layer pool their cells).
    time_reducer None for the sum-or-mean policy by variable, else 'sum', 'mean', 'min', 'max'.
    space_reducer reducer over member cells' non-NULL monthly values.
    weighted     weight cells by the fraction of their area inside the zone instead of the
                 centre rule (coverage-weighted mean; ``space_reducer`` is ignored).
    months       read only the tiles of these variables and months; values of others are NULL.

    Every zone gets a row for every (variable, month) present, NULL when it has no value.
    """
    zone_cols = ["region_type", "id"] if zone_by == "id" else ["region_type", "name"]
    regions = zoned_regions(region_shapes, "history")
    grids = _grids_of(daily_tiles.filter(F.col("source_path").endswith(".nc")), grid_specs)
    members = stash((weights_for if weighted else membership_for)(regions, zone_cols, grids), "members")
    cells = cell_monthly(daily_cells(daily_tiles, within=members, months=months), time_reducer, daily_tiles=daily_tiles)
    if weighted:
        values = zonal_weighted_mean(cells, members, zone_cols, ["variable", "date"])
    else:
        values = zonal_reduce(cells, members, zone_cols, ["variable", "date"], space_reducer)
    frame = zone_months(regions, daily_tiles, zone_cols)
    out = join_null_safe(frame, values, [*zone_cols, "variable", "date"], "left")
    if zone_by == "id":
        return out.select("region_type", "name", "id", "variable", "date", "value")
    return out.select("region_type", "name", "variable", "date", "value")


def historical_series(spark: SparkSession, tables_dir: str, store: SeriesStore | None = None) -> DataFrame:
    """Monthly gridded history per region (centre rule, zones by id), published: one
    ``{region_type}_historical.csv`` per region kind, and each kind appended to
    ``historical.{region_type}`` of ``store`` unless a key clashes. Without a store, a new one is
    seeded from the stored series.
    """
    from gridseries.plans.publish import HISTORY_CSV, fresh_store, publish, record_tables

    rows = gridded_history(
        read_table(spark, tables_dir, "daily_tiles"),
        read_table(spark, tables_dir, "region_shapes"),
        read_table(spark, tables_dir, "grid_specs"),
    )
    store = store or fresh_store(spark, tables_dir, "historical-series")
    out, outcome = publish(
        rows, "historical", store, run_dir(spark, "historical-export"), lambda k: f"{k}_historical.csv", HISTORY_CSV
    )
    record_tables(store, "historical_series", "historical", outcome)
    return out


def historical_series_refresh(spark: SparkSession, tables_dir: str, store: SeriesStore | None = None) -> DataFrame:
    """Append the regional months that ``store`` lacks and return them; stored months stay.

    Without a store, a new one is seeded from the stored series. A month is stored if its table
    has a row with the same id, variable and date, where a missing id equals a missing id. Which
    months are missing follows from tile headers; only tiles of those variables and months are read.
    """
    from gridseries.plans.publish import append_by_kind, fresh_store

    store = store or fresh_store(spark, tables_dir, "historical-refresh")
    tiles, shapes, specs = _tables(spark, tables_dir, "daily_tiles", "region_shapes", "grid_specs")
    key = ["region_type", "id", "variable", "date"]
    stored = store.read_all().filter("schema_name = 'historical'").withColumnRenamed("table_name", "region_type").select(*key)
    frame = zone_months(zoned_regions(shapes, "history"), tiles, ["region_type", "id"])
    missing = cut_lineage(join_null_safe(frame, stored, key, "left_anti"))
    if not missing.limit(1).count():
        return missing.select("region_type", "name", "id", "variable", "date", F.lit(None).cast("double").alias("value"))
    rows = gridded_history(tiles, shapes, specs, months=missing.select("variable", "date").distinct())
    new = cut_lineage(join_null_safe(rows, missing.select(*key), key, "left_semi"))
    failed = {k: v for k, v in append_by_kind(new, "historical", store).items() if v != "appended"}
    if failed:
        raise ValueError(f"months not appended: {failed}")
    return new


# Thresholds of the yearly extremes: kelvin for temperatures, millimetres a day for rain.
FROST_BELOW, SUMMER_ABOVE, HEAVY_RAIN_FROM, DRY_BELOW = 273.15, 298.15, 10.0, 1.0
EXTREME_SOURCES = {"frost_days": "tmmn", "summer_days": "tmmx", "heavy_rain_days": "pr", "dry_spell": "pr"}


def longest_run(days) -> Column:
    """Length of the longest run of consecutive numbers in an array of distinct integers."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(a, day):
        run = F.when(day == a["last"] + 1, a["run"] + 1).otherwise(F.lit(1))
        return F.struct(day.alias("last"), run.alias("run"), F.greatest(a["best"], run).alias("best"))

    return F.aggregate(F.array_sort(days), start, step, lambda a: a["best"])


def cell_extremes(cells: DataFrame) -> DataFrame:
    """Yearly extremes per cell from daily values; a missing value voids the cell's year.

    Days are gathered as sets of at most 366 numbers, already before the shuffle.
    """
    day, value = F.dayofyear("date"), F.col("value")
    days = {
        "frost_days": value < FROST_BELOW, "summer_days": value > SUMMER_ABOVE,
        "heavy_rain_days": value >= HEAVY_RAIN_FROM, "dry_spell": value < DRY_BELOW,
    }
    hit = {name: F.when((F.col("variable") == EXTREME_SOURCES[name]) & rule, day) for name, rule in days.items()}
    years = cells.filter(F.col("variable").isin(*set(EXTREME_SOURCES.values()))).groupBy(
        F.col("variable").alias("source"), "grid_id", "cx", "cy", F.year("date").alias("year")
    ).agg(F.bool_or(value.isNull()).alias("void"), *[F.collect_set(c).alias(name) for name, c in hit.items()])
    figures = F.array(*[
        F.struct(F.lit(name).alias("variable"), F.lit(source).alias("of"), (longest_run(name) if name == "dry_spell" else F.size(name)).alias("value"))
        for name, source in EXTREME_SOURCES.items()
    ])
    out = years.select("source", "grid_id", "cx", "cy", "year", "void", F.explode(figures).alias("x")).filter("x.of = source")
    return out.select("x.variable", "grid_id", "cx", "cy", "year", F.when(~F.col("void"), F.col("x.value").cast("double")).alias("value"))


def annual_climate_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frost days, summer days, heavy-rain days and the longest dry spell per region and year."""
    tiles, shapes, specs = _tables(spark, tables_dir, "daily_tiles", "region_shapes", "grid_specs")
    zone = ["region_type", "id"]
    regions = zoned_regions(shapes, "history")
    members = stash(membership_for(regions, zone, _grids_of(tiles.filter(F.col("source_path").endswith(".nc")), specs)), "members")
    values = zonal_reduce(cell_extremes(daily_cells(tiles, within=members)), members, zone, ["variable", "year"])
    named = F.array(*[F.struct(F.lit(k).alias("variable"), F.lit(v).alias("source")) for k, v in EXTREME_SOURCES.items()])
    years = _layer_dates(tiles).select(F.col("variable").alias("source"), F.year("date").alias("year")).distinct()
    present = years.withColumn("x", F.explode(named)).filter("x.source = source").select("x.variable", "year")
    out = join_null_safe(with_each(zone_names(regions, zone), present), values, [*zone, "variable", "year"], "left")
    return out.select("region_type", "name", "id", "variable", "year", "value")


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def historical_series_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly gridded history with zones keyed by region name (same names pool)."""
    tiles, shapes, grids = _tables(spark, tables_dir, "daily_tiles", "region_shapes", "grid_specs")
    return gridded_history(tiles, shapes, grids, zone_by="name")


# Reducers of the caller-chosen variant when run without arguments.
DEFAULT_TIME_REDUCER = "mean"
DEFAULT_SPACE_REDUCER = "mean"


def historical_series_custom_reducer(
    spark: SparkSession,
    tables_dir: str,
    time_reducer: str = DEFAULT_TIME_REDUCER,
    space_reducer: str = DEFAULT_SPACE_REDUCER,
) -> DataFrame:
    """Monthly gridded history with caller-chosen temporal and spatial reducers."""
    tiles, shapes, grids = _tables(spark, tables_dir, "daily_tiles", "region_shapes", "grid_specs")
    return gridded_history(
        tiles, shapes, grids, time_reducer=time_reducer, space_reducer=space_reducer
    )


def historical_series_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly gridded history with coverage-weighted zone means."""
    tiles, shapes, grids = _tables(spark, tables_dir, "daily_tiles", "region_shapes", "grid_specs")
    return gridded_history(tiles, shapes, grids, weighted=True)


def daily_zonal_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space first: mean of member cells' non-missing values per zone, variable and day."""
    tiles, shapes, grid_specs = _tables(spark, tables_dir, "daily_tiles", "region_shapes", "grid_specs")
    zone_cols = ["region_type", "id"]
    regions = zoned_regions(shapes, "history")
    grids = _grids_of(tiles.filter(F.col("source_path").endswith(".nc")), grid_specs)
    members = stash(membership_for(regions, zone_cols, grids), "members")
    values = zonal_reduce(daily_cells(tiles, within=members), members, zone_cols, ["variable", "date"], "mean")
    frame = with_each(zone_names(regions, zone_cols), _layer_dates(tiles).select("variable", "date").distinct())
    out = join_null_safe(frame, values, [*zone_cols, "variable", "date"], "left")
    return out.select("region_type", "name", "id", "variable", "date", "value")


def cell_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cells rolled up to calendar months per cell (sum for fluxes, else mean)."""
    (tiles,) = _tables(spark, tables_dir, "daily_tiles")
    return cell_monthly(daily_cells(tiles), daily_tiles=tiles).select(
        "variable", "grid_id", "cx", "cy", "date", "days", "value"
    )


def daily_cell_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily file (partial downloads included) exploded to one row per cell and day."""
    (tiles,) = _tables(spark, tables_dir, "daily_tiles")
    return daily_cells(tiles, nc_only=False).select(
        "source_path", "layer", "variable", "date", "grid_id", "cx", "cy", "value"
    )


def missing_cell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per variable and cell: days carried, days missing, and whether it is always missing.

    The days of a month become bits in the task that holds its tiles; only these are sent on by cell.
    """
    (tiles,) = _tables(spark, tables_dir, "daily_tiles")
    cells = daily_cells(tiles)
    missing = F.when(F.col("value").isNull(), F.dayofmonth("date"))
    parts = cells.withColumns({"day": F.dayofmonth("date"), "missing": missing}).groupBy(
        *BLOCK_MONTH, "cx", "cy"
    ).agg(day_bits().alias("days"), day_bits("missing").alias("missing_days"))
    cell = ["variable", "cx", "cy"]
    months = gather_cells(parts, tiles, *cell).groupBy(*cell, "month").agg(
        F.bit_count(F.bit_or("days")).alias("days"),
        F.coalesce(F.bit_count(F.bit_or("missing_days")), F.lit(0)).alias("missing_days"),
    )
    agg = months.groupBy("variable", "cx", "cy").agg(
        F.sum("days").alias("days"), F.sum("missing_days").alias("missing_days")
    )
    return agg.select(
        "variable", "cx", "cy", "days", "missing_days",
        (F.col("days") == F.col("missing_days")).alias("always_missing"),
    )


def daily_layer_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily layer's name turned into a date (day offset after '=' from 1900-01-01)."""

    (tiles,) = _tables(spark, tables_dir, "daily_tiles")
    layers = tiles.select("source_path", "layer", "layer_name").distinct()
    return layers.withColumn("date", layer_name_date("layer_name"))


def daily_stack_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each variable's yearly files stack into one series: one grid, no repeated or
    missing days."""

    (tiles,) = _tables(spark, tables_dir, "daily_tiles")
    layers = (
        tiles.filter(F.col("source_path").endswith(".nc"))
        .select(
            daily_variable("source_path").alias("variable"),
            "source_path", "layer", "grid_id",
            layer_name_date("layer_name").alias("date"),
        )
        .distinct()
    )
    per_var = layers.groupBy("variable").agg(
        F.count_distinct("source_path").alias("files"),
        F.count_distinct("grid_id").alias("grids"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    per_day = (
        layers.filter(F.col("date").isNotNull())
        .select("variable", "date", "source_path", "layer")
        .distinct()
        .groupBy("variable", "date")
        .agg(F.count("*").alias("carriers"))
    )
    day_stats = per_day.groupBy("variable").agg(
        F.count("*").alias("days"), F.count_if(F.col("carriers") > 1).alias("repeated_days")
    )
    out = per_var.join(day_stats, "variable", "left")
    span = F.datediff("last_date", "first_date") + 1
    return out.select(
        "variable", "files", "grids", "first_date", "last_date",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        F.coalesce("repeated_days", F.lit(0)).cast("long").alias("repeated_days"),
        F.coalesce(span - F.coalesce("days", F.lit(0)), F.lit(0)).cast("long").alias("missing_days"),
    )


def group_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each variable's daily files (sorted) with its one temporal reducer."""
    from gridseries.functions.harmonize import gridded_reducer

    (tiles,) = _tables(spark, tables_dir, "daily_tiles")
    files = (
        tiles.filter(F.col("source_path").endswith(".nc"))
        .select(daily_variable("source_path").alias("variable"), "source_path")
        .distinct()
    )
    return files.groupBy("variable").agg(
        gridded_reducer(F.col("variable")).alias("reducer"),
        F.sort_array(F.collect_list("source_path")).alias("files"),
    )


def daily_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily files with variable, year and reducer parsed from their names."""
    from gridseries.functions.harmonize import gridded_reducer
    from gridseries.functions.names import alnum_token, file_stem

    (tiles,) = _tables(spark, tables_dir, "daily_tiles")
    files = tiles.groupBy("source_path").agg(F.count_distinct("layer").alias("layers"))
    stem = file_stem("source_path")
    return files.select(
        "source_path",
        stem.alias("stem"),
        alnum_token(stem, 1).alias("variable"),
        alnum_token(stem, 2).alias("year"),
        F.col("source_path").endswith(".nc").alias("selected"),
        gridded_reducer(alnum_token(stem, 1)).alias("reducer"),
        "layers",
    )


# Rank accuracy of the approximate percentiles: error at most n / 10000 ranks.
PERCENTILE_ACCURACY = 10000


def approx_daily_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily cell values per variable and
    calendar month (mergeable quantile sketches; no sort of the full data)."""
    (tiles,) = _tables(spark, tables_dir, "daily_tiles")
    cells = daily_cells(tiles).filter(F.col("value").isNotNull())
    agg = cells.groupBy("variable", F.month("date").alias("month")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY).alias("p"),
    )
    return agg.select(
        "variable", "month", "n",
        F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p90"),
    )
