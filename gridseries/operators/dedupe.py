"""Exact de-duplication of rows whose copies share a key.

For a file scan, the repeated keys are found from the key columns alone (the scan prunes to
them), and for each repeated key the position of one copy (file path and row index, from
the scan's hidden ``_metadata`` column) is chosen. A left join then marks the rows of repeated
keys, and all but the chosen copies go. Spark picks the kind of join from the size of the
repeated keys. Other inputs are de-duplicated by a shuffle on the key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _position(df: DataFrame):
    try:
        df.select("_metadata.file_path", "_metadata.row_index").schema
    except AnalysisException:
        return None
    return F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))


def drop_copies(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one row of every group of rows equal in ``key_cols`` (which must identify copies:
    rows equal in the key are equal everywhere)."""
    pos = _position(df)
    if pos is None:
        return df.dropDuplicates(key_cols)
    repeated = (
        df.select(*key_cols, pos.alias("pos"))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n"), F.min("pos").alias("keep"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    flagged = df.withColumn("__pos", pos).join(repeated, key_cols, "left")
    kept = flagged.filter(F.col("keep").isNull() | (F.col("__pos") == F.col("keep")))
    return kept.drop("__pos", "keep")
