"""Ranks without one sort per group, so that a group with a third of all rows is ranked by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridseries.session import stash


def ranked(df: DataFrame, group: str | None, part: Column, order: list[Column]) -> DataFrame:
    """Add ``rank`` (from 0) by ``part``, then ``order``, and ``total``, both within ``group``.

    ``part`` cuts the order into stretches small enough for one task each; rows of a lower part come
    before those of a higher one.
    """
    keys = [group] if group else []
    df = stash(df.withColumn("part", part), "ranges")
    counts = df.groupBy(*keys, "part").agg(F.count("*").alias("n"))
    within = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = within.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*(F.col(k).alias(f"of_{k}") for k in keys), F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(within).alias("total"))
    place = F.row_number().over(Window.partitionBy(*keys, "part").orderBy(*order)) - 1
    same = F.col("part") == F.col("of_part")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
    joined = df.withColumn("place", place).join(stash(starts, "starts"), same)
    return joined.withColumn("rank", F.col("start") + F.col("place")).drop("part", "place", "start", "of_part", *(f"of_{k}" for k in keys))
