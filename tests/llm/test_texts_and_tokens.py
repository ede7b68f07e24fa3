import gzip
import hashlib
import json
import os
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridseries.llm import bpe, secrets, sharding, token_counts, warc

TEXTS = [None, "", "   ", "I'm here,  don't go\n\n now", "naïve 日本語 😀 x\u001cy\u0085", "<|endoftext|>a<|endoftext|>", "a" * 3000, "word and more 123 " * 9000, "a", "a"]


def texts(spark):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_tokens_equal_the_public_encoder(spark, folder, monkeypatch):
    monkeypatch.setattr(bpe, "SEGMENT", 50_000)
    ranks = bpe.load_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = bpe.encode_texts(texts(spark), ranks)
    assert {r["doc_id"]: r["ids"] for r in coded.collect()} == {k: known.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in bpe.decode_ids(coded, ranks).collect()} == {k: t or "" for k, t in enumerate(TEXTS)}


def test_counts_equal_the_public_tokenizer(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    counts = token_counts.count_tokens(texts(spark), token_counts.load_vocabulary(path)).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in counts} == {k: len(known.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(TEXTS)}


def test_secrets_and_their_ledger(spark, tmp_path):
    """All credentials here are made up for the test."""
    key, run = "AKIA" + "Q" * 16, "0123456789abcdef" * 2
    rows = {
        1: f"é😀 Token: '{run}' and {key}", 2: "secret=token: abcdefgh", 3: None, 4: "", 5: f"{run} {run[:20]} PASSWD=hunter2x", 6: f"{run} {run[:20]} PASSWD=hunter2x",
        7: "password = short",
    }
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows.items()], "doc_id long, text string, spans string")
    ledger = str(tmp_path / "ledger")
    found = {r["doc_id"]: [tuple(x) for x in r["spans"]] for r in secrets.scan_secrets(docs, ledger).collect()}
    five = [(0, 2, 32), (54, 0, 69)]
    assert found == {1: [(3, 0, 43), (11, 2, 43), (49, 1, 69)], 2: [], 3: [], 4: [], 5: five, 6: five, 7: []}
    assert spark.read.parquet(ledger).count() == 5
    more = docs.unionByName(spark.createDataFrame([(8, key, "x"), (None, rows[5], "x")], docs.schema))
    again = {r["doc_id"]: [tuple(x) for x in r["spans"]] for r in secrets.scan_secrets(more, ledger).collect()}
    assert again == found | {8: [(0, 1, 20)], None: five}
    assert spark.read.parquet(ledger).count() == 6
    parts = secrets.clean_parts(secrets.scan_secrets(docs, ledger).where("doc_id IN (1, 5)"))
    clean = docs.withColumn("blob", F.sha2("text", 256)).join(parts, "blob").select("doc_id", secrets.redact(F.col("text"), F.col("parts")).alias("text"))
    assert {r["doc_id"]: r["text"] for r in clean.where("doc_id < 6").collect()} == {1: "é😀 [SECRET]' and [SECRET]", 5: f"[SECRET] {run[:20]} [SECRET]"}


def test_many_secrets_in_one_text(spark):
    """Thousands of made-up credentials take no more than a moment, and a byte order mark is kept."""
    text = "".join(f"\ufeffé{k} token=abcdef{k:06}\n" for k in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secrets.scan_secrets(docs)
    spans = found.first()["spans"]
    assert len(spans) == 20_000 and all(text[s["start"] : s["stop"]] == f"token=abcdef{k:06}" for k, s in enumerate(spans))
    clean = docs.crossJoin(secrets.clean_parts(found)).select(secrets.redact(F.col("text"), F.col("parts"))).first()[0]
    assert clean == "".join(f"\ufeffé{k} [SECRET]\n" for k in range(20_000))


def test_shards_hold_the_mixture(spark):
    rows = [(k, "big" if k % 3 else ("small" if k % 2 else None), k) for k in range(999)] + [(5, "one", 1), (5, "one", 1)]
    found = sharding.interleave(spark.createDataFrame(rows, "doc_id long, source string, slot long"), shards=7).collect()
    assert len(found) == len(rows)
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} == {143}
    for source in ("big", "small", None):
        sizes = [sum(r["shard"] == s and r["source"] == source for r in found) for s in range(7)]
        assert max(sizes) - min(sizes) <= 2
    assert sharding.interleave(spark.createDataFrame([], "doc_id long, source string")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    """Payloads with the bytes that separate records, made up for the test."""
    html = {1: "x" * 1000, 2: "x" * 1000, 3: "short", 4: "short", 5: None, 6: "a\r\n\r\nWARC/1.1\r\n\r\n\0é\r\n", 7: "", 8: "x" * 1000, 9: "long\n" * 90_000}
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://h/{k} \n", t) for k, t in html.items()], "page_id long, url string, html string")
    source, path = str(tmp_path / "in"), str(tmp_path / "out")
    warc.write_pages(pages, source)
    warc.normalise_archives(spark, source, path)
    for folder in (source, f"{path}/archives"):
        found = {int(r["record_id"][10:-1]): r for r in warc.read_archives(spark, folder).collect()}
        assert {k: r["record_type"] for k, r in found.items()} == {k: "revisit" if k in (1, 2) else "response" for k in html}
        for k, text in html.items():
            data = (text or "").encode()
            assert (found[k]["size"], found[k]["digest"]) == (len(data), "sha1:" + hashlib.sha1(data).hexdigest())
            assert bytes(found[k]["payload"]) == (b"" if k in (1, 2) else data)
        assert found[1]["refers_to"] == "<urn:page:8>"
    index = [json.loads(line) for file in (tmp_path / "out/index").glob("*.json") for line in file.open()]
    assert len(index) == len(html)
    for entry in index:
        data = (tmp_path / "out/archives" / entry["archive"]).read_bytes()[entry["offset"] :][: entry["length"]]
        unpack = zlib.decompressobj(31)
        assert entry["record_id"].encode() in unpack.decompress(data) and unpack.eof and not unpack.unused_data
    assert all(gzip.open(file).read().startswith(b"WARC/1.1") for file in (tmp_path / "out/archives").glob("*.gz"))
