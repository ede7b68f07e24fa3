"""Benchmark decontamination by spaced-seed hashing.

Words are compared in windows in which fixed masks ignore some positions, so a window still
matches when words at ignored positions were replaced. Window hashes of documents are joined
with those of the benchmark. Each hit fixes how document and item lie against each other, and
the whole overlap around it is then compared word by word, tolerating replaced words.

Items that are shorter than a window are hashed as a whole and found by equal runs of words. Of items
with a fifth of their words replaced at random, 97 % or more are found from 12 words on, and 78 % at 10.

Documents first pass a filter of fixed size that holds the benchmark's hashes. It lets all true
hits through; a larger benchmark only makes it let more false ones into the exact join.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridseries.llm.near_duplicates import LOWER
from gridseries.session import stash
from gridseries.llm.texthash import BLOCK, windows, word_hashes

#: Positions that count in a window: eight words in a row, and three masks with gaps.
MASKS = ((0, 1, 2, 3, 4, 5, 6, 7), (0, 1, 3, 4, 6, 7, 9, 10), (0, 1, 2, 5, 6, 7, 10, 11), (0, 2, 3, 5, 8, 9, 11, 12))
#: Six words with gaps. Items up to ``SHORT_WORDS`` long have few windows, so these find them too.
SHORT_MASKS = ((0, 1, 2, 6, 8, 9), (0, 1, 2, 3, 5, 6), (0, 1, 4, 5, 6, 7))
SHORT_WORDS = 24
#: An overlap counts from this many words on, or when it covers the whole item.
OVERLAP_WORDS = 13
#: Each replaced word must be made up for by three equal ones.
REPLACED = -3
#: An item also counts as found when this share of all its words is equal at one alignment.
ITEM_SHARE = 0.8
FILTER_BITS = 26
COLUMNS = ("doc_id", "item_id", "start_word", "n_words", "n_equal", "item_words", "doc_words")
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
#: Code points of scripts written without spaces: Thai and Lao, Burmese, Khmer, Tai, Javanese,
#: Chinese and Japanese.
UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0xA980, 0xA9FF), (0xAA60, 0xAADF),
    (0x2E80, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every code point: 0 between words, 1 part of a word, 2 a word of its own."""
    kinds = np.array([unicodedata.category(chr(x))[0] in "LMN" for x in range(sys.maxunicode + 1)], np.uint8)
    for first, last in UNSPACED:
        kinds[first : last + 1] *= 2
    return kinds


def _spaced(text: str) -> bytes:
    """``text`` with spaces for all but letters and digits, and around words of one character."""
    pieces = []
    for at in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[at : at + BLOCK].encode("utf-32-le"), "<u4")
        kinds = _kinds()[codes]
        codes = np.where(kinds == 0, np.uint32(32), codes)
        alone = kinds == 2
        if alone.any():
            sizes = np.where(alone, 3, 1)
            codes, ends = np.repeat(codes, sizes), np.cumsum(sizes)[alone]
            codes[ends - 1] = codes[ends - 3] = 32
        pieces.append(codes.astype("<u4").tobytes().decode("utf-32-le").encode())
    return b"".join(pieces)


def text_words(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a text: runs of letters and digits, without case.

    In scripts written without spaces, every character is a word.
    """
    text = text or b""
    return word_hashes(text.translate(LOWER) if text.isascii() else _spaced(text.decode("utf-8", "replace").lower()), WORD_BYTES)[0]


def masked_windows(words: np.ndarray, lengths: Iterable[int] = (), short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all windows under all masks, and of all runs of ``lengths`` words.

    ``short`` says whether the masks for short items are among them.
    """
    found = [windows(words, mask) + np.uint64(k) for k, mask in enumerate(MASKS + SHORT_MASKS * short)] + [windows(words, tuple(range(n))) for n in lengths]
    return np.concatenate([np.arange(len(x)) for x in found]), np.concatenate(found)


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start in the document, length and equal words of the best overlap at one alignment."""
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    same = doc[low + shift : high + shift] == item[low:high]
    sums = np.concatenate(([0], np.cumsum(np.where(same, 1, REPLACED))))
    rise = sums - np.minimum.accumulate(sums)
    end = int(np.argmax(rise))
    start = int(np.flatnonzero(sums[: end + 1] == sums[: end + 1].min())[-1])
    return low + shift + start, end - start, int(same[start:end].sum())


def item_overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The best overlap at one alignment if it counts, else the whole alignment if that does."""
    best = best_overlap(doc, item, shift)
    if best[1] >= min(OVERLAP_WORDS, len(item)):
        return best
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    equal = int((doc[low + shift : high + shift] == item[low:high]).sum())
    return (low + shift, high - low, equal) if equal >= ITEM_SHARE * len(item) else None


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [text_words(x.as_py()) for x in batch.column("text")]
        hits = [masked_windows(x, [len(x)] if 0 < len(x) < len(MASKS[0]) else [], len(x) <= SHORT_WORDS) for x in words]
        lists = [[w.view(np.int64) for w in words], [p for p, _ in hits], [h.view(np.int64) for _, h in hits]]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], names=["item_id", "item", "at", "hash"])


def _bits(hashes: np.ndarray, probe: int) -> np.ndarray:
    return hashes >> np.uint64(probe * FILTER_BITS) & np.uint64((1 << FILTER_BITS) - 1)


def _filter(index: DataFrame) -> np.ndarray:
    """A bit table of fixed size in which each hash of ``index`` sets two bits."""
    mask = (1 << FILTER_BITS) - 1
    bits = index.select(F.explode(F.array(*(F.shiftrightunsigned("hash", p * FILTER_BITS).bitwiseAND(F.lit(mask)) for p in (0, 1)))).alias("bit"))
    bytes_ = bits.groupBy(F.shiftright("bit", 3).alias("at")).agg(F.expr("bit_or(shiftleft(1, cast(bit & 7 as int)))").alias("value")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    table[bytes_.column("at").to_numpy()] = bytes_.column("value").to_numpy()
    return table


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, item_id, doc, item, shifts in zip(*(batch.column(x) for x in ("doc_id", "item_id", "doc", "item", "shifts")), strict=True):
            doc, item = doc.values.to_numpy(), item.values.to_numpy()
            found = [x for x in (item_overlap(doc, item, shift) for shift in shifts.as_py()) if x]
            if found:
                rows.append((doc_id.as_py(), item_id.as_py(), *max(found, key=lambda x: (x[2], -x[0])), len(item), len(doc)))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else [[]] * len(COLUMNS))], names=list(COLUMNS))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark items in documents, also with some words replaced.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns one row per document
    and item found in it: ``doc_id``, ``item_id``, ``start_word`` and ``n_words`` of the longest
    overlap, ``n_equal`` (words that are the same), ``item_words`` and ``doc_words`` (lengths of both). An
    overlap has 13 words or more, or the whole of a shorter item, or at least 80 % of an item's
    words are equal in their places. Of items with the same text the
    smallest id stands for all. Items under 8 words are found where all their words follow each
    other, so an item of one common word is found in every document that has it. Items without
    words match nothing. Rows without id or text are left out, repeated rows count once.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy(F.col("text").cast("binary").alias("text")).agg(F.min(F.col("item_id").cast("long")).alias("item_id"))
    items = stash(items.mapInArrow(_items, "item_id long, item array<long>, at array<long>, hash array<long>"), "items")
    index = stash(items.select("item_id", F.explode(F.arrays_zip("at", "hash")).alias("x")).select("item_id", F.col("x.at").alias("item_at"), "x.hash"), "index")
    shared = docs.sparkSession.sparkContext.broadcast(_filter(index))
    short = [r["n"] for r in items.select(F.size("item").alias("n")).where(F.col("n").between(1, len(MASKS[0]) - 1)).distinct().collect()]

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                words = text_words(text.as_py())
                at, hashes = masked_windows(words, short)
                for probe in (0, 1):
                    bit = _bits(hashes, probe)
                    on = table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
                    at, hashes = at[on], hashes[on]
                if len(at):
                    rows.append((doc_id.as_py(), words.view(np.int64), at, hashes.view(np.int64)))
            ids, *lists = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(list(x), pa.list_(pa.int64())) for x in lists)], names=["doc_id", "doc", "at", "hash"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = stash(texts.mapInArrow(hits, "doc_id long, doc array<long>, at array<long>, hash array<long>"), "hits")
    one = found.select("doc_id", F.explode(F.arrays_zip("at", "hash")).alias("x")).select("doc_id", F.col("x.at").alias("doc_at"), "x.hash")
    aligned = one.join(index, "hash").groupBy("doc_id", "item_id").agg(F.collect_set(F.col("doc_at") - F.col("item_at")).alias("shifts"))
    pairs = stash(aligned, "aligned").join(items.select("item_id", "item"), "item_id").join(found.select("doc_id", "doc"), "doc_id")
    overlaps = pairs.mapInArrow(_overlaps, ", ".join(f"{x} long" for x in COLUMNS))
    best = overlaps.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_equal", "n_words", "start_word", "item_words", "doc_words")).alias("x"))
    return best.select("doc_id", "item_id", *(f"x.{c}" for c in COLUMNS[2:]))
