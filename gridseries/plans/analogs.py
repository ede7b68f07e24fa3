"""Climate analogs: for each region's projected climate, the present climates most like it.

A climate is 36 numbers, the means of rain and of daily highs and lows for each calendar month. The
search is exact. Climates are dealt to blocks, every pair of blocks is one task, and each task hands
on no more than the nearest few of its block, so the result of all pairs never exists as a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.session import cut_lineage, read_table

# Projected variables in the order of the present ones that they are set against.
PRESENT, FUTURE = ("pr", "tmmx", "tmmn"), ("pr", "tasmax", "tasmin")
PRESENT_YEARS, FUTURE_YEARS = (1991, 2020), (2021, 2040)
NEAREST = 5
# Means that hardly differ between regions say nothing.
LEAST_DEVIATION = 1e-9
BLOCK_ROWS = 2048


def monthly_climates(stored: DataFrame, key: list[str], variables: tuple[str, ...], years: tuple[int, int]) -> DataFrame:
    """``climate``, the means of each variable and calendar month, for keys that have them all."""
    wanted = stored.filter(F.col("variable").isin(*variables) & F.year("date").between(*years) & ~F.isnan("value"))
    for c in (*key, "value"):
        wanted = wanted.filter(F.col(c).isNotNull())
    slot = (F.array_position(F.array(*map(F.lit, variables)), F.col("variable")) * 12 + F.month("date")).alias("slot")
    means = wanted.groupBy(*key, slot).agg(F.avg("value").alias("mean"))
    all_means = F.transform(F.array_sort(F.collect_list(F.struct("slot", "mean"))), lambda x: x["mean"])
    return means.groupBy(*key).agg(all_means.alias("climate")).filter(F.size("climate") == 12 * len(variables))


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest present climates of one block for each future climate of another."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    points = rows.column("climate").chunk(0).flatten().to_numpy().reshape(len(rows), -1)
    future = rows.column("model").is_valid().to_numpy()
    ids = np.array(rows.column("id").to_pylist(), object)
    order = np.argsort(ids[~future], kind="stable")  # ties go to the smaller id
    present, names = points[~future][order], ids[~future][order]
    if not len(names):
        return
    for at in np.flatnonzero(future):
        distance = np.sqrt(((present - points[at]) ** 2).sum(axis=1))
        near = np.argsort(distance, kind="stable")[:NEAREST]
        same = rows.slice(at, 1).select(["table_name", "id", "model", "scenario"]).take(pa.array(np.zeros(len(near), int)))
        found = same.append_column("analog_id", pa.array(names[near], pa.string())).append_column("distance", pa.array(distance[near]))
        yield from found.to_batches()


def nearest_climates(present: DataFrame, future: DataFrame) -> DataFrame:
    """The nearest rows of ``present`` (table_name, id, climate) for each row of ``future`` (also
    model and scenario) of the same table, ranked from 1."""
    blocks = lambda df, n: df.groupBy("table_name").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(n))
    sizes = F.broadcast(blocks(present, "ps").join(blocks(future, "fs"), "table_name"))  # one row per table
    own = lambda n: F.pmod(F.hash("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    key = ["table_name", "id", "model", "scenario"]
    here = present.join(sizes, "table_name").withColumns({"p": own("ps"), "f": every("fs")})
    there = future.join(sizes, "table_name").withColumns({"f": own("fs"), "p": every("ps")})
    tasks = here.unionByName(there, allowMissingColumns=True).select(*key, "climate", "p", "f")
    found = tasks.groupBy("table_name", "p", "f").applyInArrow(
        _nearest, ", ".join(f"{c} string" for c in (*key, "analog_id")) + ", distance double"
    )
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("distance", "analog_id")).cast("int")
    return found.withColumn("rank", rank).filter(F.col("rank") <= NEAREST).select(*key, "rank", "analog_id", "distance")


def climate_analogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each region, model and scenario, the five regions whose present climate is most like the
    projected one. Differences count in standard deviations between the regions of the table."""
    stored = read_table(spark, tables_dir, "stored_series")
    parts = {s: stored.filter(F.col("schema_name") == s) for s in ("historical", "future")}
    present = cut_lineage(monthly_climates(parts["historical"], ["table_name", "id"], PRESENT, PRESENT_YEARS))
    future = monthly_climates(parts["future"], ["table_name", "id", "model", "scenario"], FUTURE, FUTURE_YEARS)
    spread = [F.stddev_pop(F.col("climate")[k]) for k in range(12 * len(PRESENT))]
    spread = F.broadcast(present.groupBy("table_name").agg(F.array(*spread).alias("spread")))  # one row per table
    in_deviations = F.zip_with("climate", "spread", lambda x, s: F.when(s >= LEAST_DEVIATION, x / s).otherwise(0.0))
    scaled = [df.join(spread, "table_name").withColumn("climate", in_deviations).drop("spread") for df in (present, future)]
    return nearest_climates(*scaled)


CLIMATE_ANALOGS_SQL = """
WITH v(present, future, k) AS (VALUES ('pr', 'pr', 0), ('tmmx', 'tasmax', 1), ('tmmn', 'tasmin', 2)),
rows AS (SELECT * FROM stored_series WHERE id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT table_name, id, k * 12 + month(date) AS slot, avg(value) AS mean FROM rows JOIN v ON variable = present
      WHERE schema_name = 'historical' AND year(date) BETWEEN 1991 AND 2020 GROUP BY ALL),
f AS (SELECT table_name, id, model, scenario, k * 12 + month(date) AS slot, avg(value) AS mean FROM rows JOIN v ON variable = future
      WHERE schema_name = 'future' AND model IS NOT NULL AND scenario IS NOT NULL AND year(date) BETWEEN 2021 AND 2040 GROUP BY ALL),
ps AS (SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY table_name, id) = 36),
fs AS (SELECT * FROM f QUALIFY count(*) OVER (PARTITION BY table_name, id, model, scenario) = 36),
s AS (SELECT table_name, slot, stddev_pop(mean) AS dev FROM ps GROUP BY ALL),
d AS (SELECT fs.table_name, fs.id, model, scenario, ps.id AS analog_id,
             sqrt(sum(CASE WHEN dev < 1e-9 THEN 0 ELSE ((fs.mean - ps.mean) / dev) ** 2 END)) AS distance
      FROM fs JOIN ps USING (table_name, slot) JOIN s USING (table_name, slot) GROUP BY ALL)
SELECT table_name, id, model, scenario,
       CAST(row_number() OVER (PARTITION BY table_name, id, model, scenario ORDER BY distance, analog_id) AS INTEGER) AS rank, analog_id, distance
FROM d QUALIFY rank <= 5
"""
