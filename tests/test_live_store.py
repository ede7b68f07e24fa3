"""Jobs on a live series store: merges, deletes and second runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from gridseries.plans.store_jobs import latest_projections, projection_store_update, satellite_series_upsert, tribal_id_alignment
from gridseries.session import read_table

DAY = dt.date(2030, 1, 1)
SERIES = "schema_name string, table_name string, name string, id string, model string, scenario string, variable string, date date, value double"


def content(store) -> list[str]:
    return sorted(str(r) for r in store.read_all().collect())


def test_highest_version_of_a_model_file_counts(spark):
    row = lambda file, day, value: ("huc", "1", "n", "m", "s", "pr", dt.date(2030, 1, day), value, f"/data/m_s_r1_pr{file}.tif")
    rows = [row("", 16, 1.0), row("_v2", 1, 2.0), row("_v10", 1, 3.0), row("_v10", 2, 4.0), row("_final", 30, 5.0)]
    df = spark.createDataFrame(rows, "region_type string, id string, name string, model string, scenario string, variable string, date date, value double, source_file string")
    got = latest_projections(df.unionByName(df.withColumn("id", F.lit(None).cast("string")))).collect()
    assert [(r["id"], r["date"].day, r["value"]) for r in got] == [("1", 2, 4.0)]
