"""A Merkle manifest of a dataset: one hash that vouches for every row, with a proof for each.

Rows are the leaves of one tree per group, in order of their ids. Every 16 nodes in a row are hashed
into their parent until one is left. The trees' tops, in order of the groups, form a last tree, whose
top is the root. A row's proof is the list of hashes beside its path, from which anyone who knows the
root can check the row without the others.

Each level is worked out with windows. Columns at fixed offsets before and after a node, masked by
its place in the run of 16 and by the run's length, are its siblings. The first child of each run
hashes its own and theirs into the parent. Windows span 256 nodes at most and ranks come from many
tasks, so that a group with a third of all rows is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridseries.llm.ranks import ranked
from gridseries.session import stash

FAN_OUT = 16
WINDOW_NODES = FAN_OUT**2


def row_hash(*values: Column | str) -> Column:
    """SHA-256, as hex text, of the values of a row.

    Each goes in as text after its length in bytes, so that no two rows read the same; null is ``-``.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def _with_siblings(level: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the hashes of a node's siblings on both sides, joined."""
    near = Window.partitionBy("tree", F.expr(f"place div {WINDOW_NODES}")).orderBy("place")
    slot = F.col("place") % FAN_OUT
    length = F.least(F.col("total") - F.col("place") + slot, F.lit(FAN_OUT))
    before = [F.when(slot >= k, F.lag("hash", k).over(near)).otherwise("") for k in range(FAN_OUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("hash", k).over(near)).otherwise("") for k in range(1, FAN_OUT)]
    return level.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """All levels above ``leaves`` (tree, place, total, hash), until each tree has one node.

    A tree that is down to one node keeps it while others still grow.
    """
    levels, most = [leaves], leaves.agg(F.max("total")).first()[0] or 0
    while most > 1:
        first = _with_siblings(levels[-1]).where(F.col("place") % FAN_OUT == 0)
        parent = F.when(F.col("total") > 1, F.sha2(F.concat("hash", "after"), 256)).otherwise(F.col("hash"))
        total = F.expr(f"(total + {FAN_OUT - 1}) div {FAN_OUT}")
        levels.append(stash(first.select("tree", F.expr(f"place div {FAN_OUT}").alias("place"), total.alias("total"), parent.alias("hash")), "merkle"))
        most = -(-most // FAN_OUT)
    return levels


def _prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add to the lowest level what ``tops`` (tree, proof and more) says of its tree.

    Going down, each node puts its own siblings in front of its parent's proof.
    """
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        above = above.withColumnsRenamed({"tree": "of_tree", "place": "of_place", "proof": "rest"})
        joined = _with_siblings(level).join(above, (F.col("tree") == F.col("of_tree")) & (F.expr(f"place div {FAN_OUT}") == F.col("of_place")))
        own = F.when(F.col("total") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast("array<struct<before: string, after: string>>"))
        above = joined.withColumn("proof", F.concat(own, "rest")).drop("of_tree", "of_place", "rest", "before", "after")
        if level is not levels[0]:
            above = above.drop("total", "hash")
    return above if len(levels) > 1 else levels[0].join(above.drop("place"), "tree")


def manifest(rows: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their hash in ``leaf_col``.

    ``subroot`` is the top of the tree of the row's group. ``proof`` is an array of ``before`` and
    ``after``, the joined hashes on both sides of the path at each level up to the root. Null is a
    group, and the first; others follow in order of their UTF-8 bytes. Rows that share an id are
    ordered by their hash. Columns of these three names are replaced; others stay and should be few.
    An empty table gives an empty result.
    """
    kept = F.struct(*(rows[f"`{c}`"] for c in rows.columns if c not in ("subroot", "root", "proof")))
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    own = rows.select(kept.alias("row"), tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("hash"))
    own = stash(own, "rows")  # a range partition reads its input twice
    placed = ranked(own.repartitionByRange("tree", "id", "hash"), "tree", F.spark_partition_id(), [F.col("id"), F.col("hash")])
    levels = _grow(stash(placed.withColumnRenamed("rank", "place").drop("id"), "leaves"))

    tops = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash")
    forest = ranked(tops.repartitionByRange("group"), "tree", F.spark_partition_id(), [F.col("group")])
    forest = _grow(stash(forest.withColumnRenamed("rank", "place"), "trees"))
    root = forest[-1].select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<before: string, after: string>>").alias("proof"))
    trees = _prove(forest, root).select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")
    return _prove(levels, stash(trees, "proofs")).select("row.*", "subroot", "root", "proof")


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a row's hash and its proof; it differs if the row was changed."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda own, x: F.sha2(F.concat(x["before"], own, x["after"]), 256))
