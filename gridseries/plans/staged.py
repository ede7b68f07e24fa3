"""Staged regional satellite rows (one per line of the extraction CSVs) to monthly series.

Order of steps: space first (the rows are already regional means), then time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions.dates import iso_text_date
from gridseries.functions.harmonize import nan_to_null
from gridseries.functions.names import alnum_token, region_table, underscore_token
from gridseries.operators.store import SeriesStore
from gridseries.operators.temporal import satellite_monthly_rollup
from gridseries.plans.satellite import POOLED_VI, VI_SENSORS, harmonize
from gridseries.session import deal, read_table

# Region kinds and products a staged file name may carry.
STAGED_LOCS = ("county", "huc", "tribe", "blm")
STAGED_PRODUCTS = ("mod16", "mod17", "mod13", "myd13", "cover", "npp")
HELPER_MARK = "preprocess"
VI_BANDS = ("NDVI", "EVI")
VI_FACTOR = 0.0001
#: Staged rows that one task rolls up.
TASK_ROWS = 500_000


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_rows")


def file_parts(file_name="file_name"):
    """(loc, product) of a staged file name: first two non-alphanumeric tokens of the name
    without '.csv'."""
    base = F.regexp_replace(F.col(file_name), r"\.csv$", "")
    return alnum_token(base, 1), alnum_token(base, 2)


def product_file_pattern() -> str:
    return r"^[A-Za-z0-9]+_[A-Za-z0-9]+\.csv$"


def harmonized_rows(rows: DataFrame) -> DataFrame:
    """Staged rows of product files (helpers skipped) in physical units, one per input row."""
    files = rows.filter(~F.col("file_name").contains(HELPER_MARK))
    loc, product = file_parts()
    files = files.select(
        region_table(underscore_token("file_name", 1)).alias("region_type"),
        F.when(product.isin(list(VI_SENSORS)), F.lit(POOLED_VI)).otherwise(product).alias("product"),
        iso_text_date("date").alias("date"),
        "id", "name", "variable", "value",
    )
    return harmonize(files).select("region_type", "product", "date", "id", "name", "variable", "value")


def harmonize_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows recoded, rescaled, dated and filtered, before any monthly rollup."""
    return harmonized_rows(_staged(spark, tables_dir))


def monthly_from_staged(rows: DataFrame) -> DataFrame:
    """Monthly series per target table, variable, name, id and month (NULL keys group)."""
    product_rows = rows.filter(F.col("file_name").rlike(product_file_pattern()))
    h = deal(harmonized_rows(product_rows), rows.count(), TASK_ROWS, "id", "variable")
    monthly = satellite_monthly_rollup(h, ["region_type", "name", "id"])
    return monthly.select("region_type", "name", "id", "variable", "date", "value")


def satellite_monthly(spark: SparkSession, tables_dir: str, store: SeriesStore | None = None) -> DataFrame:
    """Staged regional means to monthly series in physical units, routed by region kind.

    Also writes the merged ``{loc}_mcd13.csv`` files and appends each region kind to
    ``historical.{region_type}`` of ``store``, rejecting a kind whose keys clash. Without a store,
    a new one is seeded from the stored series.
    """
    from gridseries.plans.publish import append_by_kind, fresh_store, record_tables, write_partitioned_csv
    from gridseries.session import cut_lineage, run_dir

    staged_rows = _staged(spark, tables_dir)
    rows = cut_lineage(monthly_from_staged(staged_rows))
    store = store or fresh_store(spark, tables_dir, "satellite-monthly")
    write_partitioned_csv(
        merged_sensor_rows(staged_rows), run_dir(spark, "merged-sensors"), "file_name",
        ["date", "id", "name", "variable", "value"],
    )
    record_tables(store, "satellite_monthly", "historical", append_by_kind(rows, "historical", store))
    return rows


def merged_sensor_rows(rows: DataFrame) -> DataFrame:
    """Rows of both vegetation-index sensors under one '{loc}_mcd13.csv' name, all kept."""
    loc = underscore_token("file_name", 1)
    vi = rows.filter(F.col("file_name").rlike(r"^[^_]+_(mod13|myd13)\.csv$"))
    return vi.select(
        F.concat(loc, F.lit(f"_{POOLED_VI}.csv")).alias("file_name"),
        loc.alias("loc"),
        "date", "id", "name", "variable", "value",
    )


def sensor_merge_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two vegetation-index sensors' rows combined per region kind (union all), written
    as one merged CSV dataset per region kind."""
    from gridseries.plans.publish import write_partitioned_csv
    from gridseries.session import run_dir

    rows = merged_sensor_rows(_staged(spark, tables_dir))
    write_partitioned_csv(rows, run_dir(spark, "merged-sensors"), "file_name", ["loc", "date", "id", "name", "variable", "value"])
    return rows


def sensor_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of each sensor per region and index, where both exist, and their gap."""
    rows = _staged(spark, tables_dir).filter(
        F.col("file_name").rlike(r"^[^_]+_(mod13|myd13)\.csv$") & F.col("variable").isin(list(VI_BANDS))
    )
    loc, product = file_parts()
    v = nan_to_null(F.col("value")) * VI_FACTOR
    rows = rows.select(
        loc.alias("loc"), "id", "name",
        F.lower("variable").alias("variable"),
        F.trunc(iso_text_date("date"), "month").alias("date"),
        product.alias("sensor"), v.alias("v"),
    )
    agg = rows.groupBy("loc", "id", "name", "variable", "date").agg(
        F.avg(F.when(F.col("sensor") == "mod13", F.col("v"))).alias("terra"),
        F.avg(F.when(F.col("sensor") == "myd13", F.col("v"))).alias("aqua"),
    )
    both = agg.filter(F.col("terra").isNotNull() & F.col("aqua").isNotNull())
    return both.select(
        "loc", "id", "name", "variable", "date", "terra", "aqua",
        (F.col("terra") - F.col("aqua")).alias("difference"),
    )


def staged_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files with region kind, product, target table, role and merged name."""
    files = _staged(spark, tables_dir).groupBy("file_name").agg(F.count("*").alias("rows"))
    loc, product = file_parts()
    role = (
        F.when(F.col("file_name").contains(HELPER_MARK), F.lit("skip"))
        .when(product.isin(list(VI_SENSORS)), F.lit("merge"))
        .otherwise(F.lit("load"))
    )
    files = files.select("file_name", loc.alias("loc"), product.alias("product"),
                         region_table(underscore_token("file_name", 1)).alias("target_table"),
                         role.alias("role"), "rows")
    merged = F.when(
        F.col("role") == "merge", F.concat(F.col("loc"), F.lit(f"_{POOLED_VI}.csv"))
    ).otherwise(F.col("file_name"))
    return files.select(
        "file_name", "loc", "product", "target_table", "role", merged.alias("merged_name"), "rows"
    )


def known_file() -> "F.Column":
    pattern = rf"^({'|'.join(STAGED_LOCS)})_({'|'.join(STAGED_PRODUCTS)})\.csv$"
    return F.col("file_name").rlike(pattern)


def readable_date() -> "F.Column":
    shaped = F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$")
    return shaped & iso_text_date("date").isNotNull()


def extract_issues(rows: DataFrame) -> DataFrame:
    """One row per file and issue with the number of rows carrying it."""
    per_row = rows.select(
        "file_name",
        F.filter(
            F.array(
                F.when(~known_file(), F.lit("unknown_file")),
                F.when(F.col("id").isNull(), F.lit("null_id")),
                F.when(F.col("name").isNull(), F.lit("null_name")),
                F.when(F.col("value").isNull() | F.isnan("value"), F.lit("missing_value")),
                F.when(~F.coalesce(readable_date(), F.lit(False)), F.lit("bad_date")),
            ),
            lambda x: x.isNotNull(),
        ).alias("issues"),
    )
    row_issues = per_row.select("file_name", F.explode("issues").alias("issue")).groupBy(
        "file_name", "issue"
    ).agg(F.count("*").alias("rows"))
    copies = (
        rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("file_name").agg(F.sum(F.col("n") - 1).alias("rows"))
        .select("file_name", F.lit("repeated_row").alias("issue"), "rows")
    )
    return row_issues.unionByName(copies)


def extract_row_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues of staged rows per file: unknown files, missing ids or values, bad dates,
    exact repeats. Rows of unknown files and with unreadable dates are written to a
    quarantine folder."""
    from gridseries.session import run_dir

    rows = _staged(spark, tables_dir)
    quarantined_rows(rows).write.mode("errorifexists").parquet(run_dir(spark, "extract-quarantine"))
    return extract_issues(rows)


def quarantined_rows(rows: DataFrame) -> DataFrame:
    """Rows held back from the monthly load: unknown files and unreadable dates."""
    return rows.filter(~known_file() | ~F.coalesce(readable_date(), F.lit(False)))


# Expected-result SQL (DuckDB dialect) stating what the staged-row jobs return. NaN is detected by
# its text form, which DuckDB evaluates reliably inside CASE expressions.
_HARMONIZED_CTE = r"""
r AS (
  SELECT CASE WHEN split_part(file_name, '_', 1) = 'tribe' THEN 'tribes' ELSE split_part(file_name, '_', 1) END AS region_type,
         regexp_split_to_array(regexp_replace(file_name, '\.csv$', ''), '[^A-Za-z0-9]+')[2] AS product0,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$') THEN try_cast(substr(date, 1, 10) AS DATE) END AS date,
         id, name, file_name,
         lower(CASE variable WHEN 'mean' THEN 'gpp' WHEN 'ET' THEN 'et_m16' WHEN 'PET' THEN 'pet_m16' ELSE variable END) AS variable,
         CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END AS v0
  FROM extract_rows WHERE file_name NOT LIKE '%preprocess%'
), h AS (
  SELECT region_type, CASE WHEN product0 IN ('mod13', 'myd13') THEN 'mcd13' ELSE product0 END AS product,
         date, id, name, variable, file_name,
         v0 * CASE WHEN variable IN ('ndvi', 'evi', 'gpp') OR variable LIKE '%npp%' THEN 0.0001::DOUBLE
                   WHEN variable IN ('et_m16', 'pet_m16') THEN 0.1::DOUBLE ELSE 1.0::DOUBLE END AS value
  FROM r WHERE variable IS NOT NULL AND date IS NOT NULL AND variable <> 'ltr' AND date < DATE '2021-01-01'
)"""

HARMONIZE_EXTRACTS_SQL = f"""
WITH {_HARMONIZED_CTE}
SELECT region_type, product, date, id, name, variable, value FROM h
"""

SATELLITE_MONTHLY_SQL = f"""
WITH {_HARMONIZED_CTE}
SELECT region_type, name, id, variable, CAST(date_trunc('month', date) AS DATE) AS date,
       CASE WHEN variable IN ('afg', 'bgr', 'evi', 'ltr', 'ndvi', 'pfg', 'shr', 'tre') THEN avg(value)
            ELSE coalesce(sum(value), 0.0) END AS value
FROM h WHERE regexp_matches(file_name, '^[A-Za-z0-9]+_[A-Za-z0-9]+\\.csv$')
GROUP BY region_type, name, id, variable, date_trunc('month', date)
"""

SENSOR_MERGE_FILES_SQL = r"""
SELECT split_part(file_name, '_', 1) || '_mcd13.csv' AS file_name, split_part(file_name, '_', 1) AS loc,
       date, id, name, variable, value
FROM extract_rows WHERE regexp_matches(file_name, '^[^_]+_(mod13|myd13)\.csv$')
"""

SENSOR_AGREEMENT_SQL = r"""
WITH r AS (
  SELECT split_part(file_name, '_', 1) AS loc, id, name, lower(variable) AS variable,
         CAST(date_trunc('month', CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$')
                                       THEN try_cast(substr(date, 1, 10) AS DATE) END) AS DATE) AS date,
         regexp_split_to_array(regexp_replace(file_name, '\.csv$', ''), '[^A-Za-z0-9]+')[2] AS sensor,
         CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END * 0.0001::DOUBLE AS v
  FROM extract_rows
  WHERE regexp_matches(file_name, '^[^_]+_(mod13|myd13)\.csv$') AND variable IN ('NDVI', 'EVI')
), a AS (
  SELECT loc, id, name, variable, date, avg(CASE WHEN sensor = 'mod13' THEN v END) AS terra,
         avg(CASE WHEN sensor = 'myd13' THEN v END) AS aqua
  FROM r GROUP BY ALL
)
SELECT loc, id, name, variable, date, terra, aqua, terra - aqua AS difference
FROM a WHERE terra IS NOT NULL AND aqua IS NOT NULL
"""

STAGED_FILE_MANIFEST_SQL = r"""
WITH f AS (
  SELECT file_name, count(*) AS rows,
         regexp_split_to_array(regexp_replace(file_name, '\.csv$', ''), '[^A-Za-z0-9]+') AS t
  FROM extract_rows GROUP BY file_name
), g AS (
  SELECT file_name, rows, t[1] AS loc, t[2] AS product,
         CASE WHEN split_part(file_name, '_', 1) = 'tribe' THEN 'tribes' ELSE split_part(file_name, '_', 1) END AS target_table,
         CASE WHEN file_name LIKE '%preprocess%' THEN 'skip' WHEN t[2] IN ('mod13', 'myd13') THEN 'merge' ELSE 'load' END AS role
  FROM f
)
SELECT file_name, loc, product, target_table, role,
       CASE WHEN role = 'merge' THEN loc || '_mcd13.csv' ELSE file_name END AS merged_name, rows
FROM g
"""
