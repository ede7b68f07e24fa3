"""WARC archives of crawled pages, and their normalisation to one gzip member per record.

Spark's text writer makes archives that are one gzip stream each: simple to write, but a single
record can only be reached by inflating everything before it. ``normalise_archives`` inflates
each stream once, compresses every record as a member of its own and writes an index of offsets.

Archives are read and written by Spark's own sources, so they may lie in any store it can reach.
They are streamed line by line; a task holds one record at a time, whatever the archive's size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridseries.session import stash

REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(data: bytes) -> bytes:
    """``data`` as a complete gzip member without a time stamp, so that reruns give equal bytes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into gzip archives at ``path``.

    The payload is the html in UTF-8; null is empty. Of equal payloads of 1,000 bytes or more the
    one with the largest page_id is a response, and the others are revisits that refer to it.
    Rows without a page_id are left out.
    """
    html = F.coalesce("html", F.lit(""))
    own = pages.where("page_id IS NOT NULL").select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    long = own.where(F.col("size") >= REVISIT_BYTES).groupBy("digest", "size")
    copies = stash(long.agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copies")
    rows = own.join(copies, ["digest", "size"], "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))

    def record_id(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    refers = F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), record_id("first"), F.lit(f"\r\nWARC-Profile: {PROFILE}"))).otherwise("")
    target = F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\nWARC-Record-ID: "), record_id("page_id"),
        F.lit(f"\r\nWARC-Date: {date}"), target, F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), refers,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    rows.select(F.concat(head, block)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all archives as bytes. A gzip file is read by one task, from start to end."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"))


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[bytes, bytes], bytes, bytes]]:
    """Headers (lower-case names), head and block of each record in a stream of lines."""
    lines = (x for batch in batches for x in batch.column("line").to_pylist())
    head: list[bytes] = []
    for line in lines:
        if line != b"\r":
            if head or line.startswith(b"WARC/"):
                head.append(line)
            continue
        if not head:
            continue
        fields = (x.split(b":", 1) for x in head[1:] if b":" in x)
        headers = {name.strip().lower(): value.strip() for name, value in fields}
        size, parts = int(headers[b"content-length"]) + 4, []  # two line ends follow the block
        while size > 0:
            parts.append(next(lines))
            size -= len(parts[-1]) + 1
        yield headers, b"\n".join([*head, line, b""]), b"\n".join([*parts, b""])[:-4]
        head = []


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Gather rows, whose last value is a block of bytes, into batches of some megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 1000
        if size > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


MEMBERS = pa.schema({"part": pa.int64(), "offset": pa.int64(), "length": pa.int64(), "record_id": pa.string(), "member": pa.binary()})
RECORDS = pa.schema({"record_id": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "digest": pa.string(), "size": pa.int64(), "payload": pa.binary()})


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def members() -> Iterator[tuple]:
        part, offset = TaskContext.get().partitionId(), 0
        for headers, head, block in records(batches):
            member = _member(head + block + b"\r\n\r\n")
            # The writer ends each line with a zero byte. A member ends with one too, the top byte
            # of its length, unless it holds 16 MB or more; then an empty member follows.
            written = member if member[-1] == 0 else member + _member(b"")
            yield part, offset, len(member), headers[b"warc-record-id"].decode(), written[:-1]
            offset += len(written)

    yield from _batches(members(), MEMBERS)


def normalise_archives(spark: SparkSession, source: str, path: str) -> None:
    """Rewrite the gzip archives at ``source`` with one member per record.

    The archives go to ``path``/archives as ``00000.warc.gz`` and so on. ``path``/index gets JSON
    lines with ``archive``, ``record_id``, ``offset`` and ``length``: these bytes of the archive
    are a complete gzip file that holds just this record.
    """
    lines = _archive_lines(spark, source)
    members = lines.mapInArrow(_rewritten, "part long, offset long, length long, record_id string, member binary").persist(StorageLevel.DISK_ONLY)
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(f"{path}/archives")
    name = F.format_string("%05d.warc.gz", "part").alias("archive")
    members.select(name, "record_id", "offset", "length").write.json(f"{path}/index")
    members.unpersist()
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/archives")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        old = status.getPath()
        if old.getName().startswith("part-"):
            files.rename(old, spark._jvm.org.apache.hadoop.fs.Path(folder, f"{old.getName()[5:10]}.warc.gz"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple]:
        for headers, _, block in records(batches):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
            text = (headers.get(x, b"").decode() or None for x in (b"warc-record-id", b"warc-type", b"warc-refers-to", b"warc-payload-digest"))
            yield *text, size, payload

    yield from _batches(found(), RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip archives at ``path``, however they are cut into members.

    Returns record_id, record_type, refers_to, digest (as the record states it), size (of the full
    payload, also for revisits) and payload (empty for revisits).
    """
    return _archive_lines(spark, path).mapInArrow(_read, "record_id string, record_type string, refers_to string, digest string, size long, payload binary")
