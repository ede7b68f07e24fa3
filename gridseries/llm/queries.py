"""The operations of this package applied to whole tables, one function for each.

All take the session and the folder that holds the tables, and return one row per document,
page or vector unless they say otherwise. Tokenizer files are taken from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridseries.llm import bpe, decontamination, language, merkle, near_duplicates, secrets, sharding, similar_vectors, token_counts, toxicity, urls, warc
from gridseries.session import read_table, run_dir

TOKEN_LIMIT = 1024
#: Hosts and paths whose verdict is known; the longest one that fits a page decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _part(column: str, of: int):
    """A fixed remainder of each id, by which rows are held out from training."""
    return F.crc32(F.col(column).cast("string")) % of


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to eight shards that hold the same mixture of sources."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "source", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharding.interleave(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC records, normalise the archives and read them back."""
    path = run_dir(spark, "warc")
    warc.write_pages(read_table(spark, tables_dir, "pages"), f"{path}/streams")
    warc.normalise_archives(spark, f"{path}/streams", path)
    back = warc.read_archives(spark, f"{path}/archives")
    page = lambda column: F.regexp_extract(column, r"urn:page:(-?\d+)", 1).cast("long")
    stated = F.regexp_replace("digest", "^sha1:", "")
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(stated)
    return back.select(page("record_id").alias("page_id"), F.col("size").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings with a cosine of 0.95 or more and mark one of each group to keep."""
    return similar_vectors.similar_vectors(read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify every document's language, learning from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", _part("doc_id", 3) == 1)
    model = language.train_languages(docs.where(~F.col("held_out")))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overlap of a document with a benchmark item; one row per document and item."""
    return decontamination.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity, learning from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"), _part("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs.select("doc_id", (_part("doc_id", 5) == 0).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    found = secrets.scan_secrets(read_table(spark, tables_dir, "documents"))
    names = F.array(*(F.lit(name) for name, *_ in secrets.RULES))
    listed = F.array_join(F.transform("spans", lambda x: F.concat_ws(":", F.get(names, x["rule"]), x["start"].cast("string"), x["stop"].cast("string"))), ",")
    count = lambda rule: F.size(F.filter("spans", lambda x: x["rule"] == rule)).cast("long")
    counts = [count(k).alias(f"n_{name}") for k, (name, *_) in enumerate(secrets.RULES)]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens and mark those over the limit of 1,024."""
    vocabulary = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again, as counts and hashes."""
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), ranks)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say of every page whether its URL is allowed or blocked, and by which rule."""
    return read_table(spark, tables_dir, "pages").select("page_id", urls.judge_url("url", URL_RULES).alias("x")).select("page_id", "x.*")


def verify_documents(docs: DataFrame) -> DataFrame:
    """Check the texts that were received against the manifest of the documents.

    ``docs`` has the columns of documents and ``received``, the text as it arrived. Each row's hash is
    folded with its proof; the result is the root only if the text is the one that was listed.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    rows = docs.select("doc_id", "source", merkle.row_hash(*fields, "text").alias("leaf"), merkle.row_hash(*fields, "received").alias("found"))
    proven = merkle.manifest(rows, "source", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda x: F.concat(x["before"], x["after"])), "")
    folded = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), merkle.folded_root("found", "proof").alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
