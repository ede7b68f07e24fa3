"""Token counts without tokenizing most words.

Most words of ordinary text are single entries of the vocabulary. Once per tokenizer, all of its
entries are put through the merges to prove which of them come out as one token. Pre-tokens among
these count as one without any merging; only the rest is merged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gridseries.llm.bpe import CACHE_WORDS, PATTERN, pair_key, replay_merges, splitter, word_blocks


@dataclass
class CountingVocabulary:
    """``merges`` over bytes (0 to 255) and merged tokens (from 256 on, in order of their rank)."""

    merges: dict[int, int]
    whole: frozenset[str]
    special: tuple[str, ...]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(rest)}


def load_vocabulary(path: str) -> CountingVocabulary:
    """Read a byte-level BPE tokenizer file (.json) and prove its whole tokens."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    letters = byte_letters()
    number = dict(letters)
    merges = {}
    for rank, pair in enumerate(saved["model"]["merges"]):
        one, two = pair if isinstance(pair, list) else pair.split(" ")
        merges[pair_key(number[one], number[two])] = number.setdefault(one + two, 256 + rank)
    entries = [bytes(letters[x] for x in entry) for entry in saved["model"]["vocab"]]
    single = [entry for entry, tokens in zip(entries, replay_merges([list(x) for x in entries], merges), strict=True) if len(tokens) == 1]
    whole = frozenset(x.decode("utf-8", "ignore") for x in single if x.decode("utf-8", "ignore").encode() == x)
    return CountingVocabulary(merges, whole, tuple(x["content"] for x in saved["added_tokens"]))


@lru_cache(maxsize=1)
def _known_sizes(vocabulary: Broadcast) -> dict[str, int]:
    """Token counts of merged words, which this worker process keeps from task to task."""
    return {}


def count_tokens(docs: DataFrame, vocabulary: CountingVocabulary) -> DataFrame:
    """Count the tokens of every whole text.

    ``docs`` has doc_id and text; returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``. The
    strings of special tokens inside a text count as one token each. A null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, split, sizes = shared.value, splitter(PATTERN), _known_sizes(shared)
        special = re.compile("|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) or r"(?!)")
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            parts, rows, totals = [], [], [0] * len(texts)
            for row, text in enumerate(texts):
                between = special.split(text)
                totals[row] = len(between) - 1
                parts += between
                rows += [row] * len(between)
            for block in word_blocks(parts, split):
                rest = [(rows[part], [x for x in words if x not in vocabulary.whole], len(words)) for part, words in block]
                if len(sizes) > CACHE_WORDS:
                    sizes.clear()
                new = list({x for _, words, _ in rest for x in words}.difference(sizes))
                sizes.update(zip(new, map(len, replay_merges([list(x.encode()) for x in new], vocabulary.merges)), strict=True))
                for row, words, n in rest:
                    totals[row] += n - len(words) + sum(map(sizes.__getitem__, words))
            n_bytes = [len(x.encode()) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
