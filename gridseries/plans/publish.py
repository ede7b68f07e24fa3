"""Publishing job results: header CSV exports and guarded appends to the series store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.operators.store import KeyClash, SeriesStore
from gridseries.session import cut_lineage, read_table, run_dir

# Column order of the delivered and exported CSV files.
HISTORY_CSV = ["name", "id", "variable", "date", "value"]
PROJECTION_CSV = ["model", "scenario", "variable", "name", "date", "value", "id"]


# Written so that outer blanks, quotes and empty texts come back as they were.
CSV_OPTIONS = {
    "header": True, "dateFormat": "yyyy-MM-dd", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, columns: list[str]) -> None:
    """A header CSV dataset (a folder of part files) with the given column order; NULL is an
    empty field and dates are yyyy-MM-dd."""
    rows.select(*columns).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def fresh_store(spark: SparkSession, tables_dir: str, label: str) -> SeriesStore:
    """A new store in the shared folder, seeded with the stored series of ``tables_dir``."""
    store = SeriesStore(spark, run_dir(spark, label))
    store.seed(read_table(spark, tables_dir, "stored_series"))
    return store


def publish(
    rows: DataFrame,
    schema: str,
    store: SeriesStore,
    export_dir: str,
    file_name,
    csv_columns: list[str],
) -> tuple[DataFrame, dict[str, str]]:
    """Materialise ``rows`` once, export one CSV per region kind and append each kind to
    ``schema.{region_type}`` under the unique-key check.

    Returns the materialised rows and the outcome per region kind ('appended' or the reason
    of the rejection). A rejected kind writes nothing to the store.
    """
    rows = cut_lineage(rows)
    kinds = sorted(r[0] for r in rows.select("region_type").distinct().collect() if r[0] is not None)
    outcome: dict[str, str] = {}
    for kind in kinds:
        part = rows.filter(F.col("region_type") == kind)
        write_csv(part, f"{export_dir}/{file_name(kind)}", csv_columns)
        table = "tribes" if kind == "tribe" else kind
        try:
            store.append(schema, table, part)
            outcome[kind] = "appended"
        except KeyClash as e:
            outcome[kind] = f"rejected: {e}"
        except ValueError as e:
            outcome[kind] = f"rejected: {e}"
    return rows, outcome


def record_tables(store: SeriesStore, job: str, schema: str, outcome: dict[str, str]) -> None:
    """Log beside the store's tables what ``job`` did to each table of ``schema``."""
    if outcome:
        rows = store.spark.createDataFrame([(job, schema, *o) for o in outcome.items()], "job string, schema_name string, table_name string, outcome string")
        rows.withColumn("recorded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{store.root}/table_outcomes")


def append_by_kind(rows: DataFrame, schema: str, store: SeriesStore) -> dict[str, str]:
    """Append each region kind's rows to ``schema.{region_type}``; a kind whose rows clash
    with a unique key is rejected whole and writes nothing."""
    kinds = sorted(r[0] for r in rows.select("region_type").distinct().collect() if r[0] is not None)
    outcome: dict[str, str] = {}
    for kind in kinds:
        table = "tribes" if kind == "tribe" else kind
        try:
            store.append(schema, table, rows.filter(F.col("region_type") == kind))
            outcome[kind] = "appended"
        except (KeyClash, ValueError) as e:
            outcome[kind] = f"rejected: {e}"
    return outcome


def write_partitioned_csv(rows: DataFrame, path: str, name_col: str, columns: list[str]) -> None:
    """One header CSV dataset per value of ``name_col``, in a folder of that name below ``path``."""
    rows.select(*columns, name_col).write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy(name_col).csv(path)
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith(f"{name_col}="):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(folder, name.partition("=")[2]))
