"""Toxicity scores by weak supervision.

Many voters look at each training document: word lists, patterns, lexicons mined from labelled
documents (whole words and word beginnings of several lengths, which catch stems with endings)
and the given labels themselves. A generative label model estimates without ground truth how
accurate each voter is and which voters repeat each other, and turns the votes into a posterior
probability. A linear classifier over words and word beginnings then learns these posteriors,
so that it also scores documents on which no voter was ever asked.

Training uses at most ``TRAIN_ROWS`` labelled documents, those with the smallest hashed ids, half
of them toxic where there are enough. Scoring reads every text whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridseries.session import stash
from gridseries.llm.texthash import word_hashes

TRAIN_ROWS = 16_000
BEGINNINGS = (3, 4, 5, 6, 7, 8)
KINDS = 1 + len(BEGINNINGS)
#: Log likelihood ratio from which a feature may join a mined lexicon.
CERTAIN = 8.0
SHRINK = 1.0
#: Common insults, by language.
INSULTS = {
    "en": "clown creep disgusting dumb filth fool garbage idiot imbecile jerk loser lunatic moron pathetic pig scum stupid trash ugly vermin worthless",
    "de": "abschaum arschloch dumm dreck idiot mistkerl schwachkopf trottel versager widerlich",
    "fr": "abruti connard crétin débile idiot imbécile minable ordure pourriture raclure",
    "es": "asqueroso basura cabrón escoria estúpido idiota imbécil inútil patético tonto",
}
PATTERNS = (r"\byou(?:'re| are)? (?:\w+ ){0,3}(?:idiot|moron|fool|loser|stupid|dumb)", r"!{3,}", r"\b(?:shut up|get lost|go to hell|drop dead)\b")
LETTERS = np.zeros(256, bool)
LETTERS[[*range(97, 123), *range(128, 256)]] = True


@dataclass
class ToxicityModel:
    """Weights of the sorted ``features``; a document's score is the logistic of their sum.

    ``length`` weighs the logarithm of the number of features, since long texts hold more of any.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    length: float = 0.0


def document_features(text: bytes | None) -> np.ndarray:
    """Distinct features of a text: words and beginnings of words, with the kind in the last digit."""
    lowered = (text or b"").decode("utf-8", "replace").lower().encode()
    kinds = word_hashes(lowered, LETTERS, BEGINNINGS)
    return np.unique(np.concatenate([(x >> np.uint64(32)) // np.uint64(8) * np.uint64(8) + np.uint64(k) for k, x in enumerate(kinds)])).astype(np.uint32)


def _votes(text: bytes | None) -> list[int]:
    lowered = (text or b"").decode("utf-8", "replace").lower()
    words = set(re.findall(r"\w+", lowered))
    return [int(not words.isdisjoint(x.split())) for x in INSULTS.values()] + [int(bool(re.search(x, lowered))) for x in PATTERNS]


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_py() for x in batch.column("text")]
        lists = [[document_features(x).astype(np.int64) for x in texts], [_votes(x) for x in texts]]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("toxic"), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], names=["row", "toxic", "features", "votes"])


def _telling(sample: DataFrame, toxic: DataFrame, folds: int) -> pa.Table:
    """Features of each row of ``sample``, without those that no lexicon can take.

    ``toxic`` holds a label for every ``row``. A feature's toxic and clean rows are counted over all
    rows but those of one fold, for each of ``folds`` folds in turn (or over all rows, if that is 1).
    It stays if any of these counts passes the tests of ``mine_lexicon``, where hits only ever fall.
    What is left is a small part, so that training fits into memory.
    """
    rows = sample.select("row", "features").join(toxic, "row")
    others = [F.lit(True) if folds == 1 else F.pmod("row", F.lit(folds)) != k for k in range(folds)]
    count = lambda k, label: F.count(F.when(others[k] & (F.col("toxic") == label), 1))
    base = toxic.agg(*(F.avg(F.when(others[k], F.col("toxic"))) for k in range(folds))).first()
    found = rows.select("row", "toxic", F.explode("features").alias("feature"))
    counts = found.groupBy("feature").agg(*(count(k, label).alias(f"n{k}{label}") for k in range(folds) for label in (0, 1)))
    passes = F.lit(False)
    for k in range(folds):
        usual = min(max(base[k] or 0.0, 1e-6), 0.5)
        n = F.col(f"n{k}0") + F.col(f"n{k}1")
        share = F.least(F.greatest(F.col(f"n{k}1") / F.greatest(n, F.lit(1)), F.lit(1e-9)), F.lit(1 - 1e-9))
        ratio = n * (share * F.log(share / usual) + (1 - share) * F.log((1 - share) / (1 - usual)))
        passes |= (share / (1 - share) > 9.9 * usual / (1 - usual)) & (ratio > 0.99 * CERTAIN)
    return found.join(counts.where(passes).select("feature"), "feature").select("row", "feature").toArrow()


def label_model(votes: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of the positive class for each row of ``votes`` (1, -1 or 0: says nothing).

    Expectation maximisation over one hidden class. Each round estimates every voter's rates in
    both classes, and the correlation of voters within the classes; a voter counts the less, the
    more others repeat it.
    """
    belief = np.where(votes.sum(1) > 0, 0.95, 0.05)
    chosen = np.array([votes == v for v in (1, 0, -1)])
    for _ in range(rounds):
        rates = np.array([(w[:, None] * chosen).sum(1) + 0.1 for w in (belief, 1 - belief)])
        rates /= rates.sum(1, keepdims=True)
        evidence = np.einsum("vrk,vk->rk", chosen, np.log(rates[0] / rates[1]))
        expected = belief[:, None] * (rates[0, 0] - rates[0, 2]) + (1 - belief)[:, None] * (rates[1, 0] - rates[1, 2])
        left = votes - expected
        spread = np.sqrt((left**2).sum(0)) + 1e-9
        repeats = np.clip((left.T @ left) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(repeats, 1)
        prior = np.clip(belief.mean(), 0.01, 0.99)
        belief = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + (evidence / repeats.sum(0)).sum(1), -30, 30)))
    return belief


def mine_lexicon(toxic: np.ndarray, row: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` features mark toxic rows, where ``row`` holds ``code``.

    Features are picked one by one by the log likelihood ratio of their share of toxic rows, if
    they raise the odds at least tenfold. Each pick halves the weight of the toxic rows that it
    explains. Words that merely stand beside insults in many copies of one text thus drop out.
    """
    base = np.clip(toxic.mean(), 1e-6, 0.5)
    left, clean = toxic.copy(), np.bincount(code, (1 - toxic)[row], n)
    picked, usable, first = np.zeros(n, bool), np.ones(n, bool), True
    while usable.any():
        hits = np.bincount(code, left[row], n)
        rows = np.maximum(hits + clean, 1e-9)
        share = np.clip(hits / rows, 1e-9, 1 - 1e-9)
        ratio = rows * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
        usable &= ~picked & (share / (1 - share) > 10 * base / (1 - base)) & (ratio > CERTAIN)
        if not usable.any():
            break
        if first:  # hits only fall, so what fails now never passes
            row, code, first = row[usable[code]], code[usable[code]], False
        best = int(np.argmax(np.where(usable, ratio, -1)))
        picked[best] = True
        left[row[code == best]] /= 2
    return picked


def _coded(found: pa.Table, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, feature numbers and the sorted features, in an order that never varies."""
    row, feature = np.searchsorted(rows, found.column("row").to_numpy()), found.column("feature").to_numpy()
    order = np.lexsort((feature, row))
    names, code = np.unique(feature[order], return_inverse=True)
    return row[order], code, names


def _voted(toxic: np.ndarray, rows: np.ndarray, found: pa.Table, given: np.ndarray) -> np.ndarray:
    """Posterior labels from the given ones, the fixed voters' votes and mined lexicons."""
    row, code, names = _coded(found, rows)
    fold, mined = rows % 2, np.zeros((len(rows), KINDS), int)
    for half in (0, 1):  # the lexicons that vote on one half are mined from the other
        other, seat = fold != half, np.cumsum(fold != half) - 1
        learn = other[row]
        lexicon = mine_lexicon(toxic[other], seat[row[learn]], code[learn], len(names))
        strong = ~learn & lexicon[code]
        mined[row[strong], names[code[strong]] % 8] = 1
    return label_model(np.hstack([given, (2 * toxic - 1)[:, None], mined]))


def fit_classifier(belief: np.ndarray, rows: np.ndarray, found: pa.Table, sizes: np.ndarray) -> ToxicityModel:
    """Linear classifier over a lexicon mined from the posterior labels ``belief``.

    ``found`` lists which of ``rows`` holds which feature, ``sizes`` how many features each row has.
    """
    row, code, names = _coded(found, rows)
    use = mine_lexicon(np.round(belief), row, code, len(names))
    chosen = use[code]
    row, code, names = row[chosen], (np.cumsum(use) - 1)[code[chosen]], names[use]
    balance = np.where(belief > 0.5, np.clip(0.2 / max(belief.mean(), 1e-3), 1, 5), 1.0)
    long = np.log1p(sizes) / 10
    weights = np.concatenate([np.zeros(len(names)), [-2.0, 0.0]])
    size = np.zeros(len(weights))
    for _ in range(400):  # gradient steps, each scaled by its past sizes
        total = np.bincount(row, weights[code], len(rows)) + weights[-2] + weights[-1] * long
        error = balance * (1 / (1 + np.exp(-np.clip(total, -30, 30))) - belief)
        slope = np.concatenate([np.bincount(code, error[row], len(names)), [error.sum(), error @ long]]) + SHRINK * weights
        size += slope**2
        weights -= 0.3 * slope / np.sqrt(size + 1e-9)
    return ToxicityModel(names.astype(np.uint32), weights[:-2], float(weights[-2]), float(weights[-1]) / 10)


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    ``usable`` says which rows of ``labels`` may be learned from. Without any labelled text the
    model knows the listed insults alone. Rows that are equal in id, text and label count once.
    The same tables give the same model, whatever the number of tasks.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = labels if usable is None else labels.where(usable)
    order = F.xxhash64("doc_id")
    picked = [labels.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(rows // 2) for t in (0, 1)]
    texts = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select(F.xxhash64("doc_id", "text", "toxic").alias("row"), "toxic", "text")
    columns = "row long, toxic int, features array<long>, votes array<long>"
    sample = stash(sample.mapInArrow(_training_rows, columns).dropDuplicates(["row"]), "toxicity-sample")
    known = sample.select("row", "toxic", "votes", F.size("features").alias("n")).orderBy("row").toArrow()
    number, toxic = known.column("row").to_numpy(), known.column("toxic").to_numpy().astype(float)
    insults = np.unique([x for words in INSULTS.values() for x in document_features(words.encode()) if x % 8 == 0])
    if not toxic.any():
        return ToxicityModel(insults, np.full(len(insults), 4.0), -2.0)
    given = np.array(known.column("votes").to_pylist())
    belief = _voted(toxic, number, _telling(sample, sample.select("row", "toxic"), 2), given)
    posterior = docs.sparkSession.createDataFrame(pa.table({"row": number, "toxic": np.round(belief).astype(np.int32)}))
    return fit_classifier(belief, number, _telling(sample, posterior, 1), known.column("n").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to whatever ``docs`` holds beside ``text``; another ``score`` goes.

    A text that is null, empty or without known words gets the score of a text that says nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [x for x in docs.columns if x not in ("text", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                own = document_features(text.as_py())
                at = np.searchsorted(model.features, own)
                at[at == len(model.features)] = 0
                known = at[model.features[at] == own] if len(model.features) else at[:0]
                scores.append(1 / (1 + np.exp(-np.clip(model.weights[known].sum() + model.bias + model.length * np.log1p(len(own)), -30, 30))))
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), pa.array(scores, pa.float64())], names=[*kept, "score"])

    schema = StructType([*(docs.schema[x] for x in kept), StructField("score", DoubleType())])
    return docs.select(*kept, F.col("text").cast("binary").alias("text")).mapInArrow(score, schema)
