import itertools
import random
import re

import numpy as np
import pytest

from gridseries.llm import near_duplicates as nd, similar_vectors as sv
from gridseries.llm.near_duplicates import near_duplicates
from gridseries.llm.similar_vectors import similar_vectors
from gridseries.operators.components import connected_components


def made_up_copies(rng, bases=6, copies=14, words=60):
    """Texts invented for the test: each base with copies that replace more and more words."""
    vocabulary = [f"w{k}" for k in range(4000)]
    for _ in range(bases):
        base = rng.choices(vocabulary, k=words)
        for k in range(copies):
            own = list(base)
            for at in rng.sample(range(words), k % 7):
                own[at] = rng.choice(vocabulary)
            yield " ".join(own)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(ids, linked):
    root = {x: x for x in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 5)  # groups spread over several blocks
    rng = random.Random(5)
    texts = [*made_up_copies(rng), None, "", " \n\t", "one two", "ONE\ttwo", "one two three", "x " * 9000, "é É", "é é"]
    texts += texts[:3]
    docs = [(k * 7 % 997, text, "clash") for k, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string, n_shingles string")).collect()
    sets = {k: shingles(text) for k, text, _ in docs}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert {r["doc_id"]: r["component_id"] for r in found} == components(sets, linked)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {k: len(s) for k, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20, 60)] + [(100, k) for k in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 20 for k in range(20, 61)} | {k: 100 for k in range(100, 150)}


@pytest.mark.parametrize("block_rows", [512, 7])
def test_vectors_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(sv, "BLOCK_ROWS", block_rows)  # 7: groups spread over several blocks
    rng = np.random.default_rng(3)
    base = rng.standard_normal((20, 64))
    near = [b + rng.standard_normal(64) * s for b in base for s in (0, 0, 0.1, 0.2, 0.3, 0.33)]
    near += [base[0] + rng.standard_normal(64) * 0.15 for _ in range(30)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [1.0, 2.0], [2.0, 4.0]]
    rows = [(k, [float(y) for y in x], "extra") for k, x in enumerate(near)] + [(500 + k, x, "extra") for k, x in enumerate(odd)]
    found = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")).collect()}
    unit = np.array(near) / np.linalg.norm(near, axis=1)[:, None]
    linked = [(a, b) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.95), strict=True) if a < b] + [(505, 506)]
    expected = components([r[0] for r in rows], linked)
    assert {k: r["component_id"] for k, r in found.items()} == expected
    assert {k: r["n_links"] for k, r in found.items()} == {k: sum(k in pair for pair in linked) for k in expected}
