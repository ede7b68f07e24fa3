r"""Secret scans with an incremental ledger of text versions.

Every distinct text is a blob, addressed by its hash. The ledger holds the findings of each blob
under each version of the rules. A scan looks only at blobs that the ledger lacks for the current
rules, adds them, and joins findings back to all documents that hold the blob. Running it again
after new documents or versions arrive costs only the new texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridseries.session import stash
from gridseries.session import run_dir

#: Kinds of secrets in the order in which equal starts are listed: name, pattern, the group whose
#: length counts, and the least length. Matches that are too short are dropped after matching.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES_VERSION = "1"
SPAN = "struct<start: int, rule: int, stop: int>"


def _lengths(text: Column, rule: int) -> Column:
    """For each match of one rule: the text's length since the last match, that of the match, and
    that of the group that counts."""
    _, pattern, group, _ = RULES[rule]
    gaps, found, counted = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.zip_with(found, counted, lambda x, y: F.struct(F.length(x).alias("whole"), F.length(y).alias("counted")))
    joined = F.zip_with(F.slice(gaps, 1, F.size(found)), sizes, lambda gap, x: F.struct(F.lit(rule).alias("rule"), F.length(gap).alias("gap"), x["whole"].alias("whole"), x["counted"].alias("counted")))
    return F.when(text.rlike(pattern), joined).otherwise(F.array().cast("array<struct<rule: int, gap: int, whole: int, counted: int>>"))


def _findings(texts: DataFrame) -> DataFrame:
    """The spans of every ``blob`` of ``texts``, in code points, by start and rule.

    Gaps and matches alternate, so their running sum gives the positions. A window adds them up,
    which takes time in proportion to the number of matches.
    """
    lengths = texts.select("blob", F.concat(*(_lengths(F.col("text"), k) for k in range(len(RULES)))).alias("lengths")).dropDuplicates(["blob"])
    each = lengths.select("blob", F.posexplode_outer("lengths").alias("n", "x")).select("blob", "n", "x.*")
    sofar = Window.partitionBy("blob", "rule").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*(F.lit(x) for *_, x in RULES)), F.col("rule") + 1)
    placed = each.withColumn("stop", F.sum(F.col("gap") + F.col("whole")).over(sofar).cast("int"))
    span = F.when(F.col("counted") >= least, F.struct((F.col("stop") - F.col("whole")).alias("start"), "rule", "stop"))
    return placed.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def scan_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Find secrets in every text.

    ``docs`` has doc_id and text. ``ledger`` is the folder of an earlier scan's ledger, or of a
    new one; without it, a new one is made in the shared folder. Returns one row per row of
    ``docs``: ``doc_id``, ``blob`` (the text's SHA-256) and ``spans``, an array of (start, rule, stop)
    in order of start and rule, where ``rule`` counts the entries of ``RULES``. A null text is empty. Rows without an id are
    scanned like others. Repeated texts are scanned once.
    """
    spark = docs.sparkSession
    ledger = ledger or run_dir(spark, "secret-ledger")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    held = stash(texts.select("doc_id", "blob"), "blobs")
    schema = f"blob string, rules string, spans array<{SPAN}>"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    known = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == RULES_VERSION)
    new = held.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(known, "blob", "left_anti")
    new = stash(new, "unseen").select(F.col("doc_id").alias("holder"), F.col("blob").alias("wanted"))

    unseen = texts.join(new.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("blob") == F.col("wanted")))
    found = _findings(unseen.select("blob", "text")).select("blob", F.lit(RULES_VERSION).alias("rules"), F.col("spans").cast(f"array<{SPAN}>").alias("spans"))
    found.write.mode("append").parquet(ledger)
    findings = spark.read.schema(schema).parquet(ledger).where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0))
    rows = held.join(findings.select("blob", "spans"), "blob", "left")
    return rows.select("doc_id", "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def clean_parts(found: DataFrame) -> DataFrame:
    """What lies between the secrets of each ``blob``: ``parts``, an array of start and stop.

    ``found`` has one row per blob, with ``spans``. Overlapping spans count as one.
    """
    each = found.select("blob", F.explode("spans").alias("x")).select("blob", "x.*")
    ahead = Window.partitionBy("blob").orderBy("start", "rule").rowsBetween(Window.unboundedPreceding, -1)
    each = each.withColumn("clear", F.coalesce(F.max("stop").over(ahead), F.lit(0)))
    part = F.when(F.col("start") >= F.col("clear"), F.struct(F.col("clear").alias("start"), F.col("start").alias("stop")))
    ends = F.array(F.struct(F.max("stop").alias("start"), F.lit((1 << 31) - 1).alias("stop")))
    return each.groupBy("blob").agg(F.concat(F.array_sort(F.collect_list(part)), ends).alias("parts"))


def redact(text: Column, parts: Column, mark: str = "[SECRET]") -> Column:
    """Keep the clean parts of a text, with ``mark`` in place of what stood between them.

    The text is cut as UTF-32, in which a position is found without reading all that stands
    before it. A letter goes before each piece, since a byte order mark in front would vanish.
    """
    code = lambda x: F.encode(x, "UTF-32")
    size = F.octet_length(code(text))

    def cut(part: Column) -> Column:
        start = part["start"] * 4
        stop = F.least(part["stop"].cast("long") * 4, size).cast("int")
        piece = F.decode(F.concat(code(F.lit("x")), F.substring(code(text), start + 1, stop - start)), "UTF-32")
        return F.substring(piece, F.lit(2), F.length(piece))

    return F.array_join(F.transform(parts, cut), mark)
