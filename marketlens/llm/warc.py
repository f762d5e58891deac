"""Web archives: write captures as WARC records, read them back, assemble each transaction.

A capture is a response record, or a revisit that only points to an equal
payload, with a request and a metadata record that name it in
``WARC-Concurrent-To``. Archives are written by Spark's text writer, whose line
separator is the two line ends that close a record. A task reads an archive record
by record: it holds the packed file, one record and a batch of results.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import checkpoint_root
from .tables import saved

RECORDS_PER_FILE = 6000
_BATCH_ROWS, _BATCH_BYTES = 500, 16 << 20
_LINE = "\r\n"
_END = _LINE.encode()
_RECORD = ("record_id string, type string, concurrent_to string, target_uri string, date string, "
           "payload_digest string, fields map<string,string>, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write it: four digits from every five hex digits."""
    sha = F.sha1(payload)
    digits = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    out = []
    for k in range(0, 40, 5):
        bits = F.conv(F.substring(sha, k + 1, 5), 16, 10).cast("int")
        out += [F.substr(digits, F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*out)


def captures(pages: DataFrame, key: str, url: str, html: str, least_bytes: int = 0) -> DataFrame:
    """``id``, ``url``, ``body``, ``digest``, ``refers_to``: the smallest id with a payload answers, others refer to it.

    Payloads under ``least_bytes`` never refer to another. NULL pages are empty payloads.
    """
    rows = pages.select(F.col(key).alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("body")) \
        .withColumn("digest", base32_sha1(F.col("body").cast("binary")))
    # Saved, so that the join below has plain inputs and Spark can split a very common payload.
    first = saved(rows.where(F.octet_length("body") >= least_bytes).groupBy("digest")
                  .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    return rows.join(first, "digest", "left") \
        .withColumn("refers_to", F.when((F.col("id") != F.col("first")), F.col("first"))).drop("first")


def write(captured: DataFrame, folder: str) -> None:
    """Write request, response or revisit, and metadata records of each capture to archives in ``folder``."""
    clean = lambda c: F.regexp_replace(c, "[\r\n]", "")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    F.octet_length("body").cast("string"), F.lit(_LINE * 2))
    about = F.concat(F.lit("id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(_LINE),
                     F.when(revisit, F.concat(F.lit("refers-to: "), F.col("refers_to").cast("string"), F.lit(_LINE))).otherwise(""))
    name = lambda part: F.concat(F.lit("<urn:uuid:"), F.col(part), F.lit(">"))

    def record(kind: Column, own: str, block: Column, media: str, more: Column) -> Column:
        return F.concat(F.lit(f"WARC/1.1{_LINE}WARC-Type: "), kind, F.lit(f"{_LINE}WARC-Record-ID: "), name(own),
                        F.lit(f"{_LINE}WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                        F.lit(f"{_LINE}WARC-Target-URI: "), clean(F.col("url")), F.lit(_LINE), more,
                        F.lit(f"Content-Type: {media}{_LINE}Content-Length: "), F.octet_length(block).cast("string"),
                        F.lit(_LINE * 2), block)

    beside = F.concat(F.lit("WARC-Concurrent-To: "), name("u"), F.lit(_LINE))
    records = F.array(
        record(F.lit("request"), "v", F.lit(f"GET / HTTP/1.1{_LINE * 2}"), "application/http; msgtype=request", beside),
        record(F.when(revisit, "revisit").otherwise("response"), "u", F.concat(http, F.when(revisit, "").otherwise(F.col("body"))),
               "application/http; msgtype=response", F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(_LINE))),
        record(F.lit("metadata"), "w", about, "application/warc-fields", beside))
    captured.withColumns({c: F.uuid() for c in "uvw"}).select(F.explode(records).alias("value")) \
        .write.option("lineSep", _LINE * 2).option("compression", "gzip") \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {k.decode("utf-8", "replace").lower(): v.strip().decode("utf-8", "replace") for k, colon, v in pairs if colon}


def parse(archive: BinaryIO) -> Iterator[dict]:
    """The records of one unpacked archive, each cut by its stated length. A broken tail ends the archive."""
    while True:
        lines = []
        while (line := archive.readline()) not in (_END, b""):
            lines.append(line)
        head = _fields(b"".join(lines))
        if not line or not head.get("content-length", "").isdigit():
            return
        block = archive.read(int(head["content-length"]))
        archive.read(2 * len(_END))
        if "http" in head.get("content-type", ""):
            inner, _, payload = block.partition(b"\r\n\r\n")
        else:
            inner, payload = block, b""
        yield {"record_id": head.get("warc-record-id"), "type": head.get("warc-type"),
               "concurrent_to": head.get("warc-concurrent-to"), "target_uri": head.get("warc-target-uri"),
               "date": head.get("warc-date"), "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "fields": list(_fields(inner).items()), "payload": payload}


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``: ids, type, headers of the block (``fields``) and payload."""
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "type", "concurrent_to", "target_uri", "date", "payload_digest")]
                       + [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                packed, rows, size = content.as_buffer(), [], 0
                archive = io.BytesIO(packed)
                if archive.getbuffer()[:2] == b"\x1f\x8b":
                    archive = io.BufferedReader(gzip.GzipFile(fileobj=archive), 1 << 17)
                for row in parse(archive):
                    rows.append(row)
                    size += len(row["payload"])
                    if len(rows) == _BATCH_ROWS or size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, _RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``record_id`` with ``response``, ``request`` and ``metadata`` nested in it.

    The response is a response or revisit record; a missing request or metadata record is NULL.
    """
    own = F.struct(*[F.col(c) for c in records.columns])
    part = lambda kind: records.where(F.col("type") == kind).select(F.col("concurrent_to").alias("record_id"), own.alias(kind))
    return records.where(F.col("type").isin("response", "revisit")).select("record_id", own.alias("response")) \
        .join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left")


def archive_folder(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
