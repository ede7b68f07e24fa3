"""Candidate groups of any size, dealt out so that every two members meet in a bounded task.

Items that share a bucket key are candidates for each other. Buckets with the same smallest
member are pooled into one group, named after that member (its leader), because similar items
share many buckets. Groups of more than ``rows`` members are cut into blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridseries.session import stash


def leader_groups(keyed: DataFrame) -> DataFrame:
    """Members of each leader's group, from ``id`` and ``key``; single items are left out.

    Returns ``leader`` and ``id``, the leader itself included, once each.
    """
    leaders = keyed.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("top"))
    leaders = stash(leaders.where("leader < top").select("key", "leader"), "leaders")
    return keyed.join(leaders, "key").select("leader", "id").distinct()


def in_blocks(members: DataFrame, rows: int) -> DataFrame:
    """Add ``blocks``, the number of blocks of the group, and ``block``, that of the member."""
    sizes = members.groupBy("leader").agg(F.ceil(F.count("*") / rows).cast("int").alias("blocks"))
    placed = members.join(stash(sizes, "blocks"), "leader")
    return placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
