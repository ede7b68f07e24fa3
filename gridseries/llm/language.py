"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams (one to four bytes) that both contain: the
blended-spectrum presence kernel. Training compares sample texts with some of them, the landmarks
(Nystrom's approximation), and fits one ridge regression per language against all others. Since
the kernel is a product of presence vectors, landmarks and regressions fold into one matrix, and a
batch of texts is scored by one matrix product.

At most ``TRAIN_ROWS`` labelled texts are learned from, in equal parts from each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

TRAIN_ROWS, LANDMARKS = 4000, 400
LENGTHS = (1, 2, 3, 4)
GRAMS = 1 << 15  # n-grams are hashed to so many places
RIDGE = 1e-2
BATCH = 128


@dataclass
class LanguageModel:
    """``weights`` holds one column per language."""

    languages: list[str]
    weights: np.ndarray


def presence(text: bytes | None) -> np.ndarray:
    """Which hashed n-grams a text contains, as 0 or 1."""
    found = np.zeros(GRAMS, np.uint8)
    data = np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode(), np.uint8)
    for at in range(0, len(data), 1 << 18):
        piece = data[at : at + (1 << 18) + LENGTHS[-1] - 1].astype(np.uint32)
        code = np.zeros(len(piece), np.uint32)
        for n in LENGTHS:
            if len(piece) < n:
                break
            code = code[: len(piece) - n + 1] * np.uint32(256) + piece[n - 1 :]
            found[(code * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(17)] = 1
    return found


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [np.packbits(presence(x.as_py())).tobytes() for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())], names=["lang", "grams"])


def _normed(grams: np.ndarray) -> np.ndarray:
    return grams / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True, dtype=np.float32), 1))


def fit_languages(labels: list[str], packed: list[bytes]) -> LanguageModel:
    """Kernel ridge regression of every language against the rest."""
    languages = sorted(set(labels))
    texts = np.array([np.frombuffer(x, np.uint8) for x in packed])
    unpack = lambda rows: _normed(np.unpackbits(rows, axis=1).astype(np.float32))
    step = max(1, len(texts) // LANDMARKS)
    landmarks = unpack(texts[::step])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    near = np.concatenate([unpack(texts[a : a + BATCH]) @ landmarks.T for a in range(0, len(texts), BATCH)]) @ root
    wanted = np.array(labels)[:, None] == np.array(languages)
    weights = np.linalg.solve(near.T @ near + RIDGE * len(texts) / len(root) * np.eye(near.shape[1]), near.T @ wanted)
    return LanguageModel(languages, (landmarks.T @ (root @ weights)).astype(np.float32))


def train_languages(docs: DataFrame, rows: int = TRAIN_ROWS) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or lang are left out.

    The texts with the smallest hashed ids are taken. Returns None if there are none.
    """
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {x["lang"]: x["count"] for x in usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(rows).collect()}
    if not counts:
        return None
    shares = docs.sparkSession.createDataFrame([(k, min(1.0, rows / len(counts) / n)) for k, n in counts.items()], "lang string, share double")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = usable.select("lang", F.col("text").cast("binary").alias("text"), place.alias("place")).join(F.broadcast(shares), "lang").where("place < share")
    found = sample.select("lang", "text").mapInArrow(_samples, "lang string, grams binary").toPandas().sort_values(["grams", "lang"])
    return fit_languages(found["lang"].tolist(), found["grams"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the columns of ``docs`` beside ``text``.

    Texts that are null or without any letter get ``und`` and 0, as does every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [x for x in docs.columns if x not in ("text", "lang_pred", "score")]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for at in range(0, len(whole), BATCH):
                batch = whole.slice(at, BATCH)
                names, scores = [None] * len(batch), np.zeros(len(batch))
                if model:
                    grams = np.array([presence(x.as_py()) for x in batch.column("text")])
                    fit = np.clip(_normed(grams.astype(np.float32)) @ model.weights, 0, 1)
                    names, scores = [model.languages[k] for k in fit.argmax(axis=1)], fit.max(axis=1).astype(float)
                yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), batch.column("lettered"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*kept, "lettered", "lang_pred", "score"])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select(*kept, lettered.alias("lettered"), F.col("text").cast("binary").alias("text")).mapInArrow(identify, types + "lettered boolean, lang_pred string, score double")
    known = F.col("lettered") & F.col("lang_pred").isNotNull()
    return found.select(*kept, F.when(known, F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(known, F.col("score")).otherwise(0.0).alias("score"))
