"""Every column that the whole-table functions return, against plain Python."""

import os
import re
import zlib
from hashlib import sha1, sha256

import pytest
import tiktoken
from tokenizers import Tokenizer

from gridseries.llm import bpe, queries
from tests.llm import plain

WORDS = [f"word{k} and" for k in range(40)]
KEY = "AKIA" + "Z" * 16
#: Texts with credentials that are made up for the test, copies, and texts without anything.
TEXTS = [
    None, "", " \n ", "one", "one", "é😀 one two three four five", "One  two three four FIVE six", " ".join(WORDS), " ".join(WORDS), " ".join([*WORDS[:39], "other end"]),
    f"é😀 API_key: 'abcdef99' {KEY} {'0af' * 9}", f"secret=abc {'9' * 23} {KEY}", "password = '" + "f" * 30, "token: token: abcdef", "x " * 3000,
]


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    table(spark, path, "documents", [(k, t, "en" if k % 2 else None, f"s{k % 3}", len(t or ""), "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, n_chars long, score string")
    pages = [(1, "http://a.net/x", "x" * 1000), (2, None, "x" * 1000), (3, "http://spam-farm.com", None), (4, "http://b.org/fr/1", "é" * 499), (5, "http://b.org", "é" * 499)]
    table(spark, path, "pages", pages, "page_id long, url string, html string")
    vectors = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None), (6, [1.0, 0.3]), (7, [1.0, float("nan")]), (8, [1.0, 0.0])]
    table(spark, path, "embeddings", vectors, "vec_id long, embedding array<double>")
    table(spark, path, "benchmark", [(1, " ".join(WORDS[5:20])), (2, "nowhere to be found")], "item_id long, text string")
    table(spark, path, "labels", [(k, 1, 0) for k in range(5)], "doc_id long, quality int, toxic int")
    return path


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_shards(spark, folder):
    found = rows(queries.shard_documents(spark, folder), "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    data = [(t or "").encode() for t in TEXTS]
    assert {k: (r[0], r[1]) for k, r in found.items()} == {k: (len(x) + 1, zlib.crc32(x)) for k, x in enumerate(data)}
    counts = [sorted(r[4] for r in found.values() if r[3] == s) for s in range(8)]
    assert {r[2] for r in found.values()} == {"rows"} and {r[5] for r in found.values()} == {None}
    assert all(x == list(range(len(x))) for x in counts) and max(map(len, counts)) - min(map(len, counts)) <= 1


def test_archives(spark, folder):
    found = rows(queries.archive_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    record = lambda text, *kind: (len(text.encode()), sha1(text.encode()).hexdigest(), *kind)
    short, long = "é" * 499, "x" * 1000
    assert found == {1: record(long, "revisit", 2), 2: record(long, "response", None), 3: record("", "response", None), 4: record(short, "response", None), 5: record(short, "response", None)}


def test_near_duplicates(spark, folder):
    sets = {}
    for k, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = rows(queries.near_duplicate_documents(spark, folder), "doc_id", "n_shingles", "component_id", "kept")
    assert found == {k: (len(s), component[k], component[k] == k) for k, s in sets.items()}


def test_embeddings(spark, folder):
    found = rows(queries.similar_embeddings(spark, folder), "vec_id", "n_links", "component_id", "kept")
    assert found == {1: (3, 1, True), 2: (3, 1, False), 6: (3, 1, False), 8: (3, 1, False)} | {k: (0, k, True) for k in (3, 4, 5, 7)}


def test_leaks_and_scores(spark, folder):
    leaks = rows(queries.benchmark_leaks(spark, folder), "doc_id", "item_id", "start_word", "n_words", "n_equal", "item_words", "doc_words")
    assert leaks == {k: (1, 10, 30, 30, 30, 80) for k in (7, 8)} | {9: (1, 10, 30, 30, 30, 80)}
    for found, part in ((queries.document_languages(spark, folder), 3), (queries.document_toxicity(spark, folder), 5)):
        held = {r["doc_id"]: r["held_out"] for r in found.collect()}
        assert held == {k: zlib.crc32(str(k).encode()) % part == (part == 3) for k in range(len(TEXTS))}
        assert found.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert found.where("predicted <> cast(score >= 0.5 as int)").count() == 0


def test_secrets(spark, folder):
    found = rows(queries.document_secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for k, text in enumerate(TEXTS):
        text = text or ""
        kinds = [[m for m in assign.finditer(text) if len(m[2]) >= 6], [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20], [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        spans = sorted((m.start(), n, m.end()) for n, ms in enumerate(kinds) for m in ms)
        listed = ",".join(f"{('assign', 'access', 'hex')[n]}:{a}:{b}" for a, n, b in spans)
        assert found[k] == (*map(len, kinds), sha256(listed.encode()).hexdigest(), listed)


def test_tokens(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [t or "" for t in TEXTS]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = [len(known.encode(t, add_special_tokens=False).ids) for t in texts]
    assert rows(queries.document_token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit") == {k: (len(t.encode()), n, n > 1024) for k, (t, n) in enumerate(zip(texts, counts, strict=True))}
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = [coder.encode_ordinary(t) for t in texts]
    assert rows(queries.document_tokens(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == {k: (len(i), plain.digest(",".join(map(str, i))), plain.digest(t)) for k, (i, t) in enumerate(zip(ids, texts, strict=True))}


def test_page_verdicts(spark, folder):
    found = rows(queries.page_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict")
    assert found == {1: ("a.net", "/x", "net/", "block"), 2: ("", "", None, "allow"), 3: ("spam-farm.com", "", None, "block"), 4: ("b.org", "/fr/1", "org/fr/", "allow"), 5: ("b.org", "", None, "allow")}
