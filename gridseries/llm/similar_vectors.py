"""Near-duplicate embeddings: spherical-cap filters from structured random product codes.

A vector is turned by a fixed random rotation and cut into two halves, each with its own code of
random unit vectors. Every pair of codewords is one filter direction, so 1,024 codewords a half
make a million directions while only 2,048 inner products are needed. A vector belongs to each
filter whose direction scores within ``MARGIN`` of its best one; these are listed from the two
sorted halves without trying all directions. Measuring the cap from each vector's own best
direction leaves no vector without filters. Vectors that share a filter are compared exactly.

With these parameters a vector has about 45 filters, and two vectors with a cosine of 0.95 in 64
dimensions share none less than once in some thousands of cases. Filters hold more unrelated
vectors as a collection grows; take twice the codewords for four times the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridseries.llm.groups import in_blocks, leader_groups
from gridseries.operators.components import connected_components
from gridseries.session import stash

COSINE = 0.95
CODEWORDS = 1024
MARGIN = 0.09
BLOCK_ROWS = 512


@lru_cache(maxsize=4)
def product_code(dimensions: int, codewords: int) -> tuple[np.ndarray, np.ndarray]:
    """A matrix for each half of the dimensions that gives a vector's scores with its codewords."""
    rng = np.random.default_rng(dimensions)
    turn = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    halves = []
    for part in np.array_split(turn, 2, axis=1):
        code = rng.standard_normal((part.shape[1], codewords))
        halves.append(part @ (code / np.maximum(np.linalg.norm(code, axis=0), 1e-300)))
    return halves[0], halves[1]


def cap_filters(vectors: np.ndarray, codewords: int = CODEWORDS, margin: float = MARGIN) -> tuple[np.ndarray, np.ndarray]:
    """All (row, filter) pairs whose direction scores within ``margin`` of the row's best."""
    first, second = (vectors @ half for half in product_code(vectors.shape[1], codewords))
    best = second.max(axis=1)
    need = first.max(axis=1) + best - margin
    row, one = np.nonzero(first >= (need - best)[:, None])
    at, two = np.nonzero(second[row] >= (need[row] - first[row, one])[:, None])
    return row[at], one[at] * codewords + two


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1)[:, None]
    return flat / np.linalg.norm(flat, axis=1)[:, None]


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes = batch.column("id").to_numpy(), batch.column("vector").value_lengths().to_numpy()
        for dimensions in np.unique(sizes):
            rows = np.flatnonzero(sizes == dimensions)
            for at in range(0, len(rows), 256):
                some = rows[at : at + 256]
                row, key = cap_filters(_unit(batch.column("vector").take(pa.array(some))))
                yield pa.RecordBatch.from_arrays([pa.array(ids[some][row]), pa.array(key + (int(dimensions) << 32))], names=["id", "key"])


def _share_earlier_group(earlier: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each pair of rows meets in a group before this one; ``earlier`` lists those of each row."""
    groups, at = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(earlier)), earlier.value_lengths().to_numpy())
    shared = np.zeros((len(earlier), len(earlier)), dtype=bool)
    for start in range(0, len(groups), 2048):
        some = (at >= start) & (at < start + 2048)
        member = np.zeros((len(earlier), 2048), dtype=np.float32)
        member[row[some], at[some] - start] = 1
        shared |= member @ member.T > 0
    return shared[a, b]


def _links(table: pa.Table) -> pa.Table:
    """What one block, or two blocks together, add to each member: the rows it is linked with and the
    smallest id that links lead to within them.

    Pairs stay here, since their number grows with the square of a group of near copies. Each is
    counted only in the first group that both members share.
    """
    table = table.combine_chunks()
    ids, block, copies = (table.column(c).to_numpy() for c in ("id", "block", "copies"))
    unit = _unit(table.column("vector").chunk(0))
    one, two = np.flatnonzero(block == block.min()), np.flatnonzero(block != block.min())
    if len(two):
        a, b = np.nonzero(unit[one] @ unit[two].T >= COSINE)
        a, b = one[a], two[b]
    else:
        a, b = np.nonzero(np.triu(unit @ unit.T >= COSINE, 1))
    if len(a):
        new = ~_share_earlier_group(table.column("earlier").chunk(0), a, b)
        a, b = a[new], b[new]
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    others = np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, a, before[b])
    linked = np.unique(a)
    return pa.table({"id": ids[linked], "others": others[linked], "low": low[linked]})


def similar_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of 0.95 or more and group what is linked.

    Returns one row per input row with an id: ``vec_id``, ``n_links`` (other rows linked with it
    directly), ``component_id`` (the smallest id reachable over links) and ``kept`` (true where
    that is the row's own id). Vectors that are null, empty or zero, or hold a null, NaN or
    infinite component, are linked with nothing, nor are vectors of different lengths. Equal
    vectors are linked and compared with others once for all. Other columns are not read.
    """
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where("vec_id IS NOT NULL")
    usable = "size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    classes = stash(rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    keyed = stash(classes.select("id", "vector").mapInArrow(_filters, "id long, key long"), "caps")
    members = stash(leader_groups(keyed), "groups")
    placed = in_blocks(members, BLOCK_ROWS)

    groups = members.groupBy("id").agg(F.collect_list("leader").alias("leaders"))
    vectors = classes.join(groups, "id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = placed.select("leader", "id", "block", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    tasks = tasks.join(vectors, "id").withColumn("earlier", F.expr("filter(leaders, x -> x < leader)")).drop("leaders")
    found = stash(tasks.groupBy("leader", "low", "high").applyInArrow(_links, "id long, others long, low long"), "links")

    links = found.groupBy("id").agg(F.sum("others").alias("others"))
    roots = stash(connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b"))), "roots").withColumnRenamed("node", "id")
    found = classes.join(links, "id", "left").join(roots, "id", "left")
    found = stash(found.select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "classes")
    result = rows.join(found, "vector", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
