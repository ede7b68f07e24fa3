"""Byte-level BPE: encoding by corpus-level merge replay, and decoding.

Texts are cut into pre-tokens by a pattern. The distinct pre-tokens of a block of documents form
a small corpus on which the merges are replayed in rank order: an inverted index leads from each
mergeable pair to its positions in all words, so that a merge touches only those places and
updates only their neighbours. Every word is encoded once per block and reused by all documents.
"""

from __future__ import annotations

import base64
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate
from unicodedata import category

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

#: How the public rank files split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT = 1 << 20  # characters of a long text that are cut up at a time
BLOCK_WORDS = 400_000  # pre-tokens whose distinct forms are encoded together
CACHE_WORDS = 600_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def mergeable_pairs(ranks: dict[bytes, int]) -> dict[int, int]:
    """Every pair of tokens whose joined bytes are a token, under ``pair_key``, and that token."""
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[pair_key(left, right)] = rank
    return pairs


def pair_key(left: int, right: int) -> int:
    return left << 32 | right


def replay_merges(words: list[list[int]], pairs: dict[int, int]) -> list[list[int]]:
    """Apply all merges to ``words`` (lists of byte tokens), lowest merged token first.

    ``pairs`` gives the token that a pair merges into. Within a word, equal merges apply from
    left to right.
    """
    symbols = [-1]
    for word in words:
        symbols += word
        symbols.append(-1)
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    merged_into, places = pairs.get, {}
    last = -1
    for at, symbol in enumerate(symbols):
        if last >= 0 <= symbol and (merged := merged_into(last << 32 | symbol)) is not None:
            if merged in places:
                places[merged].append(at - 1)
            else:
                places[merged] = [at - 1]
        last = symbol
    queue = list(places)
    heapify(queue)
    while queue:
        token = heappop(queue)
        found = places.pop(token)
        found.sort()
        for at in found:
            right = after[at]
            one, two = symbols[at], symbols[right]
            if one < 0 or two < 0 or merged_into(one << 32 | two) != token:
                continue
            symbols[at], symbols[right] = token, -2
            after[at] = end = after[right]
            before[end] = at
            start = before[at]
            for place, key in ((start, symbols[start] << 32 | token), (at, token << 32 | symbols[end])):
                if key >= 0 and (merged := merged_into(key)) is not None:
                    if merged in places:
                        places[merged].append(place)
                    else:
                        places[merged] = [place]
                        heappush(queue, merged)
    out, start = [], 1
    for word in words:
        out.append([x for x in symbols[start : start + len(word)] if x >= 0])
        start += len(word) + 1
    return out


@lru_cache(maxsize=8)
def splitter(pattern: str) -> Callable[[str], list[str]]:
    r"""A function that cuts text by a split pattern, with Python's ``re``.

    ``re`` lacks ``\\p``, so the classes of letters, numbers and white space are written out as
    character ranges: once for texts within the basic plane, where a class is a quick table
    look-up, and once for all characters. Words, the most frequent case, are tried first; no
    other alternative starts like them.
    """
    word = r" ?\p{L}+"
    if f"|{word}|" in pattern:
        pattern = f"{word}|" + pattern.replace(f"|{word}|", "|", 1)

    def written_out(top: int) -> re.Pattern:
        def ranges(inside: Callable[[str], bool]) -> str:
            flags = [False, *(inside(chr(x)) for x in range(top)), False]
            edges = [x for x in range(top + 1) if flags[x] != flags[x + 1]]
            return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2], strict=True))

        own = pattern
        for name, kind in ((r"\p{L}", "L"), (r"\p{N}", "N")):
            inside = ranges(lambda x, kind=kind: category(x)[0] == kind)
            own = own.replace(f" ?{name}+", f" ?[{inside}]+").replace(name, inside)
        space = ranges(lambda x: x.isspace() and not "\x1c" <= x <= "\x1f")
        return re.compile(own.replace(r"[^\s", f"[^{space}").replace(r"\s", f"[{space}]").replace(r"\S", f"[^{space}]"))

    basic, full = written_out(0x10000), written_out(sys.maxunicode + 1)
    beyond = re.compile("[\U00010000-\U0010ffff]")
    return lambda text: (full if beyond.search(text) else basic).findall(text)


def segments(text: str) -> Iterator[str]:
    """Cut a long text before a blank that follows other text, where pre-tokens always end."""
    at = 0
    while len(text) - at > SEGMENT:
        cut = re.compile(r"(?<=\S) ").search(text, at + SEGMENT)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def word_blocks(texts: Iterable[str | None], split: Callable[[str], list[str]]) -> Iterator[list[tuple[int, list[str]]]]:
    """Blocks of (row, pre-tokens of one segment), of about ``BLOCK_WORDS`` pre-tokens each."""
    block, size = [], 0
    for row, text in enumerate(texts):
        for part in segments(text or ""):
            block.append((row, split(part)))
            size += len(block[-1][1])
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    yield block


class Encoder:
    """Encodes batches of texts; keeps the tokens of recent words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pairs, self.split = ranks, mergeable_pairs(ranks), splitter(pattern)
        self.known: dict[str, bytes] = {}  # token ids as 32-bit integers

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        new = [(word, word.encode()) for word in words if word not in self.known]
        whole = {word: array("i", [self.ranks[data]]).tobytes() for word, data in new if data in self.ranks}
        self.known |= whole
        rest = [(word, data) for word, data in new if word not in whole]
        byte = [self.ranks[bytes([x])] for x in range(256)]
        encoded = replay_merges([[byte[x] for x in data] for _, data in rest], self.pairs)
        self.known.update((word, array("i", tokens).tobytes()) for (word, _), tokens in zip(rest, encoded, strict=True))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of every text; a null text is empty."""
        ids, sizes = [], [0] * len(texts)
        for block in word_blocks(texts, self.split):
            self.learn({word for _, words in block for word in words})
            for row, words in block:
                ids.append(b"".join(map(self.known.__getitem__, words)))
                sizes[row] += len(ids[-1]) // 4
        ends = pa.array([0, *accumulate(sizes)], pa.int32())
        values = pa.Array.from_buffers(pa.int32(), sum(sizes), [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(ends, values)


@lru_cache(maxsize=1)
def _encoder(ranks: Broadcast, pattern: str) -> Encoder:
    """The encoder of this worker process, which keeps its known words from task to task."""
    return Encoder(ranks.value, pattern)


def _types(df: DataFrame, without: str) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema if f.name != without)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Replace the text column by ``ids``, the token ids of each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.drop("ids") if text_col != "ids" else docs

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared, pattern)
        for batch in batches:
            names = [x for x in batch.schema.names if x != text_col]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), encoder.encode(batch.column(text_col).to_pylist())], names=[*names, "ids"])

    return docs.mapInArrow(encode, _types(docs, text_col) + "ids array<int>")


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; null ids give no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: data for data, rank in shared.value.items()}.__getitem__
        for batch in batches:
            decoded = [b"".join(map(token, x.values.to_numpy().tolist() if x.is_valid else [])) for x in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])

    return tokens.mapInArrow(decode, _types(tokens, "decoded") + "decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every text: doc_id, number of tokens, hashes of the ids and of the decoded bytes."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
