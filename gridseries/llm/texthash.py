"""Vectorised 64-bit hashes of words and word sequences in UTF-8 text.

A text is hashed as bytes: every byte maps to a fixed random number, and prefix sums of those
numbers times powers of an odd base give the hash of any byte range in constant time. That
turns splitting and hashing a document into a few numpy passes, whatever its number of words.
Texts longer than ``BLOCK`` bytes are cut at white space, so scratch memory stays bounded.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) * np.uint64(BASE))


BYTE_CODES = random_words(256, 1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(n, BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def _pieces(data: np.ndarray, inside: np.ndarray):
    """Cut long texts between words; a single longer word stays whole."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data) and inside[end]:
            gaps = np.flatnonzero(~inside[at:end])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                later = np.flatnonzero(~inside[end:])
                end = end + int(later[0]) if len(later) else len(data)
        yield data[at:end], inside[at:end]
        at = end


def word_hashes(data: bytes, word_bytes: np.ndarray, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """Hashes of the runs of ``word_bytes`` (a table of 256 booleans) in ``data``, in order.

    The first array holds one hash per word. For each length in ``prefixes`` another array
    follows with the hashes of the first bytes of those words that are longer than that.
    """
    out: list[list[np.ndarray]] = [[] for _ in range(1 + len(prefixes))]
    whole = np.frombuffer(data, np.uint8)
    for piece, inside in _pieces(whole, word_bytes[whole]):
        starts, ends = _spans(inside)
        size = BLOCK if len(piece) <= BLOCK else len(piece)
        up, down = _powers(size)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_CODES[piece] * up[: len(piece)], out=sums[1:])
        out[0].append(mix((sums[ends] - sums[starts]) * down[starts]))
        for k, length in enumerate(prefixes, 1):
            s = starts[ends - starts > length]
            out[k].append(mix((sums[s + length] - sums[s]) * down[s] + np.uint64(length)))
    return [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in out]


def windows(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """One hash per position from the words at ``offsets`` (ascending, from 0) after it."""
    n = len(words) - offsets[-1]
    total = np.zeros(max(n, 0), np.uint64)
    if n > 0:
        for k, code in zip(offsets, random_words(len(offsets), 2), strict=True):
            total += words[k : k + n] * (code | np.uint64(1))
    return mix(total + np.uint64(len(offsets)))
