"""Streaming jobs: per-cell months, staged satellite months, and guarded appends."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.functions.dates import layer_name_date, month_start
from gridseries.functions.harmonize import GRIDDED_SUM_VARIABLES, satellite_is_mean
from gridseries.functions.names import daily_variable
from gridseries.operators.store import SeriesStore
from gridseries.plans.loads import assess_batches, delivered_files, parse_batches
from gridseries.plans.staged import harmonized_rows, product_file_pattern
from gridseries.operators.temporal import distinct_days
from gridseries.session import cut_lineage, read_table, run_dir
from gridseries.sources.tiles import explode_cells

# What became of each delivered file, and the round in which it was judged.
VERDICT = "batch_id bigint, file_name string, schema_name string, table_name string, data_lines bigint, status string, reason string, round string"


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A one-character glob class lets the file source accept the table whether it is stored
    # as a single file or as a folder of part files.
    path = path[:-1] + "[t]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _changes_sink(out_dir: str):
    """foreachBatch writer: each micro-batch's changed rows go to their own batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_dir}/changes/batch={batch_id:012d}"
        )

    return write


def _latest(spark: SparkSession, out_dir: str, key: list[str]) -> DataFrame:
    """Current value of every key: its row from the latest batch that changed it."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    win = Window.partitionBy(*key).orderBy(F.desc("batch"))
    return changes.withColumn("_rank", F.row_number().over(win)).filter(F.col("_rank") == 1).drop("_rank", "batch")


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_cell_monthly(spark: SparkSession, tables_dir: str, out_dir: str):
    """Start the per-cell monthly stream; runs over what is available, then stops."""
    tiles = _stream(spark, tables_dir, "daily_tiles").filter(F.col("source_path").endswith(".nc"))
    # Re-delivered tiles are exact copies with the same tile id; the state keeps seen ids.
    tiles = tiles.dropDuplicates(["tile_id"])
    tiles = tiles.withColumn("variable", daily_variable("source_path")).withColumn(
        "day", F.dayofmonth(layer_name_date("layer_name"))
    ).withColumn("date", month_start(layer_name_date("layer_name")))
    cells = explode_cells(tiles, ["variable", "date", "day"])
    agg = cells.groupBy("variable", "grid_id", "cx", "cy", "date").agg(
        distinct_days().alias("days"), F.count("*").alias("values"), F.count("value").alias("valid"), F.sum("value").alias("total")
    )
    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(_changes_sink(out_dir))
        .trigger(availableNow=True)
        .start()
    )


def streaming_cell_monthly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-cell monthly values maintained from a stream of daily tiles."""
    out_dir = out_dir or run_dir(spark, "stream-cell-monthly")
    run_to_end(start_cell_monthly(spark, tables_dir, out_dir))
    cur = _latest(spark, out_dir, ["variable", "grid_id", "cx", "cy", "date"])
    rolled = F.when(
        F.col("variable").isin(list(GRIDDED_SUM_VARIABLES)), F.col("total")
    ).otherwise(F.col("total") / F.col("valid"))
    return cur.select(
        "variable", "grid_id", "cx", "cy", "date",
        F.col("days").cast("int").alias("days"),
        F.when(F.col("valid") == F.col("values"), rolled).alias("value"),
    )


def start_satellite_monthly(spark: SparkSession, tables_dir: str, out_dir: str):
    """Start the staged-rows monthly stream; late rows update their month's running sums."""
    rows = _stream(spark, tables_dir, "extract_rows").filter(F.col("file_name").rlike(product_file_pattern()))
    h = harmonized_rows(rows).withColumn("date", month_start("date"))
    agg = h.groupBy("region_type", "name", "id", "variable", "date").agg(
        F.sum("value").alias("total"), F.count("value").alias("valid")
    )
    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(_changes_sink(out_dir))
        .trigger(availableNow=True)
        .start()
    )


def streaming_satellite_monthly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly satellite series kept current from a stream of staged rows; every row counts,
    however late. The change folders double as the upsert log of the historical tables."""
    out_dir = out_dir or run_dir(spark, "stream-satellite-monthly")
    run_to_end(start_satellite_monthly(spark, tables_dir, out_dir))
    cur = _latest(spark, out_dir, ["region_type", "name", "id", "variable", "date"])
    value = F.when(
        satellite_is_mean("variable"),
        F.when(F.col("valid") > 0, F.col("total") / F.col("valid")),
    ).otherwise(F.coalesce("total", F.lit(0.0)))
    return cur.select("region_type", "name", "id", "variable", "date", value.alias("value"))


def complete_files(lines: DataFrame) -> DataFrame:
    """Files whose lines have arrived without a gap from the header on."""
    files = lines.groupBy("batch_id").agg(F.max("line_no").alias("last"), F.count("*").alias("lines"))
    return files.filter("last = lines").select("batch_id")


def streaming_guarded_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None, store: SeriesStore | None = None) -> DataFrame:
    """Delivered series files appended as they arrive, each accepted or rejected whole.

    Lines stream into a staging folder. When the stream has caught up, complete files that were not
    judged before are judged in batch_id order against the store. The verdicts are recorded first,
    then accepted files are appended under the number of that round, which the store commits with
    them. A run that finds recorded files not yet in the store appends them, so that a stop at any
    point neither loses nor repeats a row. Start again with the same ``out_dir`` to go on. Without a
    store, one is kept there, seeded from the stored series. Returns all lines accepted so far.
    """
    out_dir = out_dir or run_dir(spark, "stream-guarded-append")
    query = (
        _stream(spark, tables_dir, "series_batch").writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(_changes_sink(f"{out_dir}/staged"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    store = store or SeriesStore(spark, f"{out_dir}/store")
    if store.is_empty():
        store.seed(read_table(spark, tables_dir, "stored_series"))
    staged = spark.read.parquet(f"{out_dir}/staged/changes").drop("batch").dropDuplicates(["batch_id", "line_no"])
    verdicts = f"{out_dir}/verdicts"
    spark.createDataFrame([], VERDICT).write.mode("append").parquet(verdicts)
    _append_judged(staged, spark.read.schema(VERDICT).parquet(verdicts), store)  # what a stop may have left

    judged = spark.read.schema(VERDICT).parquet(verdicts)
    new = staged.join(judged, "batch_id", "left_anti").join(complete_files(staged), "batch_id", "left_semi")
    new = cut_lineage(new)
    if new.limit(1).count():
        parsed, files, stored = parse_batches(new), delivered_files(new), store.read_all()
        found = assess_batches(parsed, files, stored, "future").unionByName(assess_batches(parsed, files, stored, "historical"))
        found.withColumn("round", F.lit(uuid.uuid4().hex)).select(judged.columns).write.mode("append").parquet(verdicts)
    judged = spark.read.schema(VERDICT).parquet(verdicts)
    return _append_judged(staged, judged, store)


def _append_judged(staged: DataFrame, judged: DataFrame, store: SeriesStore) -> DataFrame:
    """Append the accepted files of every round that the store has not taken; return all their lines."""
    loaded = judged.filter("status = 'loaded'")
    rows = parse_batches(staged).join(loaded.select("batch_id", "round"), "batch_id")
    target = ["round", "schema_name", "table_name"]
    for load_id, schema, table in loaded.select(*target).distinct().collect():
        part = F.struct(*target) == F.struct(F.lit(load_id), F.lit(schema), F.lit(table))
        store.append(schema, table, rows.filter(part), load_id)
    future = lambda c: F.when(F.col("schema_name") == "future", F.col(c)).alias(c)
    return rows.select(
        "batch_id", "line_no", "schema_name", "table_name", "name", "id", future("model"), future("scenario"), "variable", "date", "value"
    )
