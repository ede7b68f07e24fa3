"""Shards that all hold the same mixture of sources: proportional stratified interleaving.

Rows are shuffled within each source by a seeded hash and ranked. A row's rank as a fraction of
its source's size says where it stands in the overall order, so every stretch of that order holds
all sources in proportion. Cutting it into equal stretches gives the shards.

Ranks come from counts of small hash ranges instead of one sort per source, so that a source with
a third of all rows is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridseries.llm.ranks import ranked

#: Hash ranges within each source, and stretches of the overall order, that are ranked apart.
RANGE_BITS = 12


def interleave(rows: DataFrame, source_col: str = "source", id_col: str = "doc_id", shards: int = 8, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most, and hold each source in the proportion of the whole, within
    two rows. Null is a source of its own. Repeated ids are ranked one after the other, by their
    other columns. All columns are kept and should be few: join texts to the result by id. The
    columns ``shard``, ``slot`` and those that start with ``_`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot") and not c.startswith("_")]
    own = rows.select(F.struct(*kept).alias("row"), F.col(source_col).alias("stratum"), F.xxhash64(F.lit(seed), id_col).alias("hash"), F.xxhash64(*kept).alias("tie"))
    part = (F.shiftright("hash", 64 - RANGE_BITS) + (1 << RANGE_BITS) // 2).cast("int")
    placed = ranked(own, "stratum", part, [F.col("hash"), F.col("tie")])
    shift = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) / (1 << 20)  # else small sources would all start together
    placed = placed.withColumn("fraction", (F.col("rank") + shift) / F.col("total")).drop("rank", "total")
    order = [F.col(c) for c in ("fraction", "hash", "tie")]
    spread = ranked(placed, None, F.least(F.floor(F.col("fraction") * (1 << RANGE_BITS)), F.lit((1 << RANGE_BITS) - 1)).cast("int"), order)
    shard = F.expr(f"cast((rank * {shards}) div total as int)")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return spread.withColumn("shard", shard).select("row.*", "shard", (F.col("rank") - first).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write documents into one folder per shard below ``path``, in the order of their slots."""
    placed = docs.join(assigned.select(id_col, "shard", "slot"), id_col)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
