"""Near-duplicate documents: a multi-index Hamming join of b-bit MinHash signatures.

A document is the set of its distinct 5-word shingles. Its signature has 32 symbols of 16 bits,
each from one MinHash function, so that two documents agree in a symbol about as often as their
sets overlap. The signature is cut into 8 chunks of 4 symbols. Two signatures that differ in at
most 15 symbols have, by the pigeonhole principle, a chunk with at most one differing symbol;
leaving out each symbol of each chunk in turn gives 32 keys, and any such pair shares one. At a
similarity of exactly 0.75 a pair shares no key about once in 40,000 cases.

Pairs that share a key are compared on their full sets. Documents with equal sets stand for
each other throughout. In a group of more near copies than fit one block, members are first
compared with the group's leader and their own block. Only documents that are then still apart
from the leader's component visit the other blocks, so a large group of similar texts costs
work in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridseries.operators.components import connected_components
from gridseries.llm.groups import in_blocks, leader_groups
from gridseries.session import stash
from gridseries.llm.texthash import mix, random_words, windows, word_hashes

WORDS = 5
CHUNKS, CHUNK_SYMBOLS = 8, 4
BLOCK_ROWS = 256

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False
MINHASH = random_words(CHUNKS * CHUNK_SYMBOLS, 3) | np.uint64(1)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct 5-word shingles; of the whole text if it has fewer words."""
    words = word_hashes((text or b"").translate(LOWER), WORD_BYTES)[0]
    if not len(words):
        return words
    return np.unique(windows(words, tuple(range(min(WORDS, len(words))))))


def signature_keys(shingles: np.ndarray) -> np.ndarray:
    """The join keys of a set: every chunk of its signature with each symbol left out in turn."""
    least = np.full(len(MINHASH), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096] * MINHASH[:, None]).min(axis=1), out=least)
    symbols = (mix(least) & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK_SYMBOLS)
    keys = np.empty((CHUNKS, CHUNK_SYMBOLS), np.uint64)
    for left_out in range(CHUNK_SYMBOLS):
        a, b, c = np.delete(symbols, left_out, axis=1).T
        place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(left_out)
        keys[:, left_out] = place << np.uint64(48) | a << np.uint64(32) | b << np.uint64(16) | c
    return keys.ravel().view(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            s = shingle_set(text.as_py())
            same = [int(x.sum().view(np.int64)) for x in (s, mix(s + np.uint64(1)))] if len(s) else [None, None]
            rows.append((len(s), *same, signature_keys(s) if len(s) else None))
        n, one, two, keys = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "same_1", "same_2", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch.column("text")]
        found = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])
        meant = [s.sum() == same.as_py() for s, same in zip(sets, batch.column("same_1"), strict=True)]
        yield found.filter(pa.array(meant, pa.bool_()))


def linked_sets(a: int, sizes: np.ndarray, starts: np.ndarray, codes: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which sets share at least 75 % of their union with set ``a``. ``seen`` is scratch space."""
    own = codes[starts[a] : starts[a] + sizes[a]]
    seen[own] = 1
    common = np.add.reduceat(seen[codes], starts, dtype=np.int64)
    seen[own] = 0
    return 100 * common >= 75 * (sizes[a] + sizes - common)


def _links(table: pa.Table) -> pa.Table:
    """Links that join the components of one block; visiting rows are compared with all others."""
    table = table.combine_chunks()
    ids, part, visits = (table.column(c).to_numpy() for c in ("id", "part", "visits"))
    sets = table.column("shingles").chunk(0)
    sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    seen, part, found = np.zeros(len(distinct), np.uint8), part.copy(), []
    for a in np.flatnonzero(visits) if visits.any() else range(len(ids)):
        apart = part != part[a]
        if not apart.any():
            continue
        for b in np.flatnonzero(linked_sets(a, sizes, starts, codes, seen) & apart):
            if part[b] != part[a]:
                found.append((ids[a], ids[b]))
                part[part == part[b]] = part[a]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})


def _compare(placed: DataFrame, sets: DataFrame, *groups: str) -> DataFrame:
    rows = placed.join(sets, "id").select(*groups, "id", "part", "visits", "shingles")
    return rows.groupBy(*groups).applyInArrow(_links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose 5-word shingle sets overlap by 75 % of their union or more.

    Returns one row per id: ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (true for that id alone). Texts that are null
    or without words have no shingles and are linked with nothing. If an id occurs in several
    rows, the row with the smallest set stands for it. Rows without an id are left out. Other
    columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).where("doc_id IS NOT NULL")
    features = docs.mapInArrow(_features, "doc_id long, n_shingles long, same_1 long, same_2 long, keys array<long>")
    features = stash(features, "features")
    one = features.groupBy("doc_id").agg(F.min(F.struct("n_shingles", "same_1", "same_2")).alias("set")).select("doc_id", "set.*")
    same = ["n_shingles", "same_1", "same_2"]
    classes = stash(one.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")

    keyed = features.join(classes.select(F.col("id").alias("doc_id"), *same), ["doc_id", *same]).select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    placed = stash(in_blocks(leader_groups(keyed), BLOCK_ROWS), "placed")
    wanted = placed.select("id").distinct().join(classes.select("id", "same_1"), "id")
    texts = docs.withColumnRenamed("doc_id", "id").join(wanted, "id")
    sets = stash(texts.mapInArrow(_sets, "id long, shingles array<long>"), "sets")

    home = placed.withColumn("block", F.explode(F.when(F.col("id") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))))
    links = stash(_compare(home.select("leader", "block", "id", F.col("id").alias("part"), F.lit(False).alias("visits")), sets, "leader", "block"), "links")
    components = stash(connected_components(links), "found")

    large = placed.where("blocks > 1").join(components.withColumnRenamed("node", "id"), "id", "left")
    large = stash(large.withColumn("part", F.coalesce("component", "id")).drop("component"), "large")
    heads = large.where("id = leader").select("leader", F.col("part").alias("head"))
    apart = large.join(stash(heads, "heads"), "leader").where("part <> head")
    trips = stash(apart.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("trips")), "trips")
    guests = apart.join(trips, "leader").select("leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("id", F.lit(1)), "trips").cast("int").alias("trip"), "id", "part", F.lit(True).alias("visits"))
    hosts = large.join(trips, "leader").select("leader", "block", F.explode(F.sequence(F.lit(0), F.col("trips") - 1)).alias("trip"), "id", "part", F.lit(False).alias("visits"))
    more = _compare(guests.unionByName(hosts), sets, "leader", "block", "trip")

    roots = connected_components(links.unionByName(more))
    classes = classes.join(stash(roots, "roots").withColumnRenamed("node", "id"), "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    result = one.join(stash(classes, "classes"), same, "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
