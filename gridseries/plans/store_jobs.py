"""Store maintenance: export, merges of fresh months, the tribal reload, and common tribal ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.functions.harmonize import SATELLITE_VARIABLES
from gridseries.functions.names import file_stem, slug_all_apostrophes, underscore_token
from gridseries.operators.store import SCHEMAS, TABLES, KeyClash, SeriesStore
from gridseries.plans.projection import projection_rows
from gridseries.plans.publish import CSV_OPTIONS, HISTORY_CSV, PROJECTION_CSV, fresh_store, record_tables, write_partitioned_csv
from gridseries.plans.staged import monthly_from_staged
from gridseries.session import cut_lineage, read_table, run_dir, stash

HIST_KEY = ["id", "variable", "date"]


def export_series(stored: DataFrame, out_dir: str) -> DataFrame:
    """Write each stored table as a header CSV dataset and read the files back.

    Historical tables become ``{table}_historical.csv`` (name, id, variable, date, value),
    future tables ``{table}.csv`` (model, scenario, variable, name, date, value, id). The
    read-back keeps id as text, reads empty fields as NULL and parses dates and values.
    """
    spark = stored.sparkSession
    hist = stored.filter(F.col("schema_name") == "historical").withColumn(
        "file_name", F.concat("table_name", F.lit("_historical.csv"))
    )
    fut = stored.filter(F.col("schema_name") == "future").withColumn(
        "file_name", F.concat("table_name", F.lit(".csv"))
    )
    for rows, cols, sub in ((hist, HISTORY_CSV, "historical"), (fut, PROJECTION_CSV, "future")):
        write_partitioned_csv(rows, f"{out_dir}/{sub}", "file_name", cols)
    back = None
    for cols, sub in ((HISTORY_CSV, "historical"), (PROJECTION_CSV, "future")):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
        # Any mark that no field holds tells missing fields from quoted empty ones.
        df = spark.read.options(**CSV_OPTIONS, enforceSchema=False, multiLine=True, nullValue="\0").schema(schema).csv(f"{out_dir}/{sub}/*")
        df = df.withColumn("file_name", F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1))
        for c in ("model", "scenario"):
            if c not in cols:
                df = df.withColumn(c, F.lit(None).cast("string"))
        df = df.select(
            "file_name", "name", "id", "model", "scenario", "variable",
            F.to_date("date", "yyyy-MM-dd").alias("date"),
            F.col("value").cast("double").alias("value"),
        )
        back = df if back is None else back.unionByName(df)
    return back


def series_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every stored table to a header CSV and return what reading the files gives."""
    stored = read_table(spark, tables_dir, "stored_series")
    return export_series(stored, run_dir(spark, "series-export"))


def merge_months(stored_hist: DataFrame, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert fresh monthly rows into stored historical rows.

    ``stored_hist`` and ``fresh`` carry table_name, name, id, variable, date, value. A fresh
    row with a complete key replaces every stored row of its table with that key; other fresh
    rows are added. A table whose fresh rows repeat a complete key is left unchanged.
    Returns (merged rows, tables left unchanged).
    """
    full = fresh.filter(F.col("id").isNotNull() & F.col("variable").isNotNull() & F.col("date").isNotNull())
    blocked = (
        full.groupBy("table_name", *HIST_KEY).count().filter(F.col("count") > 1)
        .select("table_name").distinct()
    )
    fresh_ok = fresh.join(blocked, "table_name", "left_anti")
    keys = full.join(blocked, "table_name", "left_anti").select("table_name", *HIST_KEY)
    kept = stored_hist.join(keys, ["table_name", *HIST_KEY], "left_anti")
    cols = ["table_name", "name", "id", "variable", "date", "value"]
    return kept.select(*cols).unionByName(fresh_ok.select(*cols)), blocked


def satellite_series_upsert(spark: SparkSession, tables_dir: str, store: SeriesStore | None = None) -> DataFrame:
    """Merge fresh monthly satellite rows into the four historical tables of ``store``, each at once.

    A table whose fresh rows repeat a key stays as it is; the store's log says so. Without a store,
    a new one is seeded from the stored series. Returns the resulting rows of all tables.
    """
    store = store or fresh_store(spark, tables_dir, "satellite-upsert")
    hist = store.read_all().filter(F.col("schema_name") == "historical")
    fresh = monthly_from_staged(read_table(spark, tables_dir, "extract_rows"))
    fresh = cut_lineage(fresh.withColumnRenamed("region_type", "table_name"))
    merged, _ = merge_months(hist, fresh)
    outcome = {}
    for table in TABLES:
        try:
            store.upsert("historical", table, fresh.filter(F.col("table_name") == table))
            outcome[table] = "merged"
        except KeyClash as clash:
            outcome[table] = f"unchanged: {clash}"
    record_tables(store, "satellite_series_upsert", "historical", outcome)
    return merged


def reload_tribal_satellite(stored_hist_tribes: DataFrame, fresh: DataFrame, variables) -> tuple[DataFrame, bool]:
    """Delete the satellite variables, then append fresh rows unless a key would repeat.

    Returns (resulting table, whether the append was accepted).
    """
    kept = stored_hist_tribes.filter(~F.col("variable").isin(list(variables)) | F.col("variable").isNull())
    full = fresh.filter(F.col("id").isNotNull())
    cols = ["name", "id", "variable", "date", "value"]
    repeats = full.groupBy(*HIST_KEY).count().filter(F.col("count") > 1).select(*HIST_KEY)
    clashes = full.select(*HIST_KEY).join(kept.select(*HIST_KEY).distinct(), HIST_KEY, "left_semi")
    rejected = repeats.unionByName(clashes).limit(1).count() > 0
    if rejected:
        return kept.select(*cols), False
    return kept.select(*cols).unionByName(fresh.select(*cols)), True


def satellite_history_reload(spark: SparkSession, tables_dir: str, store: SeriesStore | None = None) -> DataFrame:
    """Replace the satellite variables of historical.tribes with freshly rolled-up months.

    Without a ``store``, a new one is seeded from the stored series.
    """
    store = store or fresh_store(spark, tables_dir, "tribal-reload")
    fresh = monthly_from_staged(read_table(spark, tables_dir, "extract_rows"))
    fresh = cut_lineage(fresh.filter(F.col("region_type") == "tribes"))
    result, accepted = reload_tribal_satellite(store.read("historical", "tribes"), fresh, SATELLITE_VARIABLES)
    store.delete_variables("historical", "tribes", list(SATELLITE_VARIABLES))
    if accepted:
        store.append("historical", "tribes", fresh)
    outcome = "reloaded" if accepted else "deleted: the fresh rows repeat a unique key"
    record_tables(store, "satellite_history_reload", "historical", {"tribes": outcome})
    return result


def latest_projections(rows: DataFrame) -> DataFrame:
    """One row per series and calendar month, of those that projection files give for it.

    The file's version counts first (``v2`` as fifth part of its name, else 1), then the date, then
    the file's path. Rows that lack a part of the unique key are left out.
    """
    version = F.regexp_extract(underscore_token(file_stem("source_file"), 5), "v([0-9]+)", 1).try_cast("decimal(38,0)")
    best = F.struct(F.coalesce(version, F.lit(1)).alias("version"), "date", "source_file", "value", "name")
    series = ["region_type", "id", "variable", "scenario", "model"]
    rows = rows.dropna(subset=[*series, "date"]).repartition(*series)  # else rows are sorted before and after they are sent
    return rows.groupBy(*series, F.trunc("date", "month").alias("month")).agg(F.max(best).alias("best")).select(*series, "month", "best.date", "best.value", "best.name")


#: Stored projections are kept if they differ by less than rounding to three decimals explains.
SAME_VALUE = 0.0015


def projection_store_update(
    spark: SparkSession, tables_dir: str, state: str | None = None, store: SeriesStore | None = None
) -> DataFrame:
    """Put new and re-run model files into the live projection tables: months that changed are
    replaced, missing ones added, all others stay. Returns the rows written, so none on a second run.

    Without a ``store``, a new one is seeded from the stored series.
    """
    store = store or fresh_store(spark, tables_dir, "projection-update")
    new = latest_projections(projection_rows(spark, tables_dir, state))
    series = ["region_type", "id", "variable", "scenario", "model", "month"]
    stored = store.read_all().filter("schema_name = 'future'").withColumnRenamed("table_name", "region_type")
    stored = stored.withColumn("month", F.trunc("date", "month")).groupBy(*series).agg(
        F.count("*").alias("rows"), F.min(F.struct("date", "name", "value")).alias("old")
    )
    same = (F.col("rows") == 1) & (F.col("old.date") == F.col("date")) & F.col("old.name").eqNullSafe(F.col("name"))
    same = same & (F.abs(F.col("old.value") - F.col("value")) <= SAME_VALUE)
    found = new.join(stored, series, "left").filter(~F.coalesce(same, F.lit(False)))
    action = F.when(F.col("rows").isNull(), "added").otherwise("replaced").alias("action")
    changed = stash(found.select(action, "region_type", "id", "name", "model", "scenario", "variable", "date", "value"), "changed-months")
    counts = {r["region_type"]: r["count"] for r in changed.groupBy("region_type").count().collect()}
    for table in counts:
        store.upsert("future", table, changed.filter(F.col("region_type") == table), by_month=True)
    record_tables(store, "projection_store_update", "future", {t: f"{n} months written" for t, n in counts.items()})
    return changed


def aligned_ids(rows: DataFrame) -> DataFrame:
    """Tribal rows of both schemas with ``old_id``, the common ``id``, and why an id was ``kept``.

    The common id is made from the land's name. A row without a name takes the one name that rows
    with its id have; if they have none or several, the id stays ('unclear name'). It also stays
    ('clash') wherever the new id would give rows with different ids the same unique key.
    """
    names = rows.dropna(subset=["id", "name"]).groupBy("id").agg(F.min("name").alias("first"), F.max("name").alias("last"))
    names = names.select(F.col("id").alias("old_id"), F.when(F.col("first") == F.col("last"), F.col("first")).alias("only"))
    rows = rows.withColumnRenamed("id", "old_id").join(names, "old_id", "left")
    slug = slug_all_apostrophes(F.coalesce("name", "only"))
    rows = rows.withColumn("new", F.when(F.col("old_id").isNotNull(), F.coalesce(slug, "old_id")))
    keyed = rows.dropna(subset=["new", "variable", "date"]).filter("schema_name = 'historical' OR (scenario IS NOT NULL AND model IS NOT NULL)")
    future = [F.when(F.col("schema_name") == "future", F.col(c)).alias(c) for c in ("scenario", "model")]
    keys = keyed.groupBy("schema_name", "new", "variable", "date", *future).agg(F.min("old_id").alias("a"), F.max("old_id").alias("b"))
    clashes = keys.filter("a <> b").select("new", F.lit(True).alias("clash")).distinct()
    kept = F.when(F.col("clash"), "clash").when(slug.isNull() & F.col("old_id").isNotNull(), "unclear name")
    return rows.join(clashes, "new", "left").select(
        "schema_name", "old_id", F.when(F.col("clash"), F.col("old_id")).otherwise(F.col("new")).alias("id"),
        "name", "model", "scenario", "variable", "date", "value", kept.alias("kept"),
    )


def tribal_id_alignment(spark: SparkSession, tables_dir: str, store: SeriesStore | None = None) -> DataFrame:
    """Give all stored series of a tribal land one id, in both tribal tables of ``store``.

    Ids that had to stay are listed in ``kept_ids`` beside the tables. A table without changes is not
    written. Without a store, a new one is seeded from the stored series. Returns every tribal row
    with its id before and after.
    """
    store = store or fresh_store(spark, tables_dir, "tribal-ids")
    rows = cut_lineage(aligned_ids(store.read_all().filter("table_name = 'tribes'")))
    changed = {r[0] for r in rows.filter("id <> old_id").select("schema_name").distinct().collect()}
    for schema in sorted(changed):
        store.replace(schema, "tribes", rows.filter(F.col("schema_name") == schema))
    kept = rows.filter("kept IS NOT NULL").select("schema_name", "old_id", "kept").distinct()
    kept.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(f"{store.root}/kept_ids")
    return rows.drop("kept")


__all__ = [
    "SCHEMAS", "series_csv_export", "satellite_series_upsert", "satellite_history_reload", "projection_store_update", "tribal_id_alignment",
]
