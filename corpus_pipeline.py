"""A corpus pipeline: from raw documents to token ids for training.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables, and returns documents with the same columns; the last returns token ids. ``run`` writes
every stage's result as Parquet in the shared folder and reads it back, so that a lost machine
never costs more than the stage at work.

Every row is judged by its own text, whatever its doc_id. Rows may lack one or share it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridseries.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from gridseries.session import read_table, stash


#: A benchmark item costs a document its place if this many words of it stand there in a row, or
#: if it makes up this share of the document's words. Shorter items are found in ordinary prose.
LEAK_WORDS = 8
LEAK_SHARE = 0.5


def _boxed(docs: DataFrame) -> DataFrame:
    """Each row's columns in one struct ``row``, so that no name of theirs can clash, beside the text."""
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), "text")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, boxed, with a unique ``row_id``; written out so that every later read finds the same ids."""
    return stash(_boxed(docs).drop("text").withColumn("row_id", F.monotonically_increasing_id()), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(_boxed(docs), model).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, one with the smallest doc_id."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows.select("row_id", "row.text"), "row_id").select(F.col("doc_id").alias("row_id"), "component_id")
    groups = stash(groups.join(rows.select("row_id", "row.doc_id"), "row_id"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"]
    kept = groups.groupBy("component_id").agg(first.alias("row_id"))
    repeated = stash(groups.join(kept, "row_id", "left_anti").select("row_id"), "repeated")
    return rows.join(repeated, "row_id", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a long part of a benchmark item, or hardly anything but an item."""
    rows = _numbered(docs)
    found = decontamination.benchmark_overlaps(rows.select(F.col("row_id").alias("doc_id"), "row.text"), read_table(spark, sf_dir, "benchmark"))
    leaks = found.where((F.col("n_words") >= LEAK_WORDS) | (F.col("n_words") >= LEAK_SHARE * F.col("doc_words")))
    leaks = stash(leaks.select(F.col("doc_id").alias("row_id")).distinct(), "leaks")
    return rows.join(leaks, "row_id", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and bring ``n_chars`` up to date."""
    found = secrets.scan_secrets(docs).where("size(spans) > 0").dropDuplicates(["blob"])
    parts = stash(secrets.clean_parts(found), "secrets")
    marked = _boxed(docs).withColumn("blob", F.sha2("text", 256)).join(parts, "blob", "left")
    text = F.when(F.col("parts").isNotNull(), secrets.redact(F.col("text"), F.col("parts"))).otherwise(F.col("text"))
    size = F.when(F.col("parts").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    done = marked.withColumn("text", text)
    new = {"text": F.col("text"), "n_chars": size}
    return done.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the columns of documents beside the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_texts(docs, bpe.load_ranks(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
