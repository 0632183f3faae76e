"""Web archives: writing pages as WARC records and reading captures back.

A capture is a response (or a revisit of an equal one), the request that led to
it and metadata about it.  These are separate records, tied together by their
concurrent-to identifiers.  Reading joins them into one nested row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Scratch

#: Payloads of fewer bytes are always stored in full.
MIN_REVISIT_BYTES = 100
#: Copies of the table of repeated payloads, so that one payload's pages spread over as many tasks.
SALTS = 16
END = "\r\n"
CAPTURED = ("response", "revisit", "resource")

RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.list_(pa.string())),
    ("target_uri", pa.string()), ("date", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])
RECORD_DDL = ("record_id string, record_type string, concurrent_to array<string>, target_uri string, date string, "
              "payload_bytes bigint, payload_digest string, payload binary, fields map<string,string>")


def _lines(*lines: str | Column) -> Column:
    """Header lines, each ended; null ones are left out."""
    return F.concat_ws("", *[F.concat(line if isinstance(line, Column) else F.lit(line), F.lit(END))
                             for line in lines])


def _record(kind: str | Column, own: str, block: Column, *headers: Column) -> Column:
    """A record without the two line ends that close it."""
    kind = kind if isinstance(kind, Column) else F.lit(kind)
    head = _lines("WARC/1.1", F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), own),
                  F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                  F.concat(F.lit("WARC-Target-URI: "), "uri"), *headers,
                  F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), "")
    return F.concat(head.cast("binary"), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a capture into gzipped WARC files.

    The payload is the html in UTF-8, empty for null.  Of pages with equal
    payloads of ``MIN_REVISIT_BYTES`` or more, the smallest page_id is stored in
    full and the others as revisits of it.  Rows that share this smallest id, and
    rows without an id, are stored in full too.  Line breaks in addresses are escaped.
    """
    address = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    read = pages.select("page_id", address.alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    read = read.withColumn("digest", F.sha2("payload", 256))
    repeated = Scratch(pages.sparkSession, "payloads").save(
        read.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
            F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
        .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")), "repeated")
    rows = read.withColumn("salt", F.pmod(F.xxhash64("page_id", "uri"), F.lit(SALTS)).cast("int")).join(
        repeated, ["digest", "salt"], "left")
    again = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    ids = {k: F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")) for k in ("response", "request", "metadata")}
    rows = rows.select("*", again.alias("again"), *[v.alias(k) for k, v in ids.items()])

    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  F.concat(F.lit("Content-Length: "), F.octet_length("payload").cast("string")), "").cast("binary")
    response = _record(
        F.when(F.col("again"), "revisit").otherwise("response"), "response",
        F.when(F.col("again"), http).otherwise(F.concat(http, F.col("payload"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(F.col("again"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"))
    to = F.concat(F.lit("WARC-Concurrent-To: "), "response")
    request = _record("request", "request", F.concat(F.lit("GET "), "uri", F.lit(" HTTP/1.1" + 2 * END)).cast("binary"),
                      to, F.lit("Content-Type: application/http; msgtype=request"))
    fields = _lines(F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                    F.when(F.col("again"), F.concat(F.lit("refers-to-page-id: "), F.col("first").cast("string"))))
    metadata = _record("metadata", "metadata", fields.cast("binary"), to, F.lit("Content-Type: application/warc-fields"))
    # A record ends with two line ends: the text writer's line separator.
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.select(F.col("value").cast("string")).write.option("lineSep", 2 * END).option(
        "compression", "gzip").option("maxRecordsPerFile", 30000).text(folder)


def _headers(stream) -> list[tuple[str, str]]:
    found = []
    while (line := stream.readline().strip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found.append((name.strip().lower(), value.strip()))
    return found


def parse_records(content: bytes, payloads: bool) -> Iterator[dict]:
    """Records of one archive file, plain or gzipped; a file that breaks off is an error."""
    raw = io.BytesIO(content)
    stream = gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        headers = _headers(stream)
        one = dict(headers)
        length = int(one.get("content-length", 0))
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {one.get('warc-record-id')} breaks off")
        kind, media = one.get("warc-type"), one.get("content-type", "")
        fields, payload = [], block
        if media.startswith("application/http"):
            body = io.BytesIO(block)
            body.readline()
            fields, payload = _headers(body), body.read()
        elif media.startswith("application/warc-fields"):
            fields, payload = _headers(io.BytesIO(block)), b""
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
        if kind == "revisit":  # the payload is stored elsewhere; the headers describe it
            digest = one.get("warc-payload-digest", "").rpartition(":")[2].lower() or None
            size = next((int(v) for k, v in fields if k == "content-length" and v.isdigit()), None)
        yield {"record_id": one.get("warc-record-id"), "record_type": kind,
               "concurrent_to": [v for k, v in headers if k == "warc-concurrent-to"],
               "target_uri": one.get("warc-target-uri"), "date": one.get("warc-date"), "payload_bytes": size,
               "payload_digest": digest, "payload": payload if payloads else None, "fields": list(dict(fields).items())}


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archive files in a folder, payloads only if asked for."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_records(content.as_py(), payloads):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with nested ``response``, ``request`` and ``metadata``.

    Either side may name the other as concurrent.  A capture lacking one of the
    two has null there; of several it keeps the one with the smallest record id.
    A record stored twice counts once.  Requests and metadata that belong to no
    captured response form no capture.
    """
    response = F.struct("record_type", "target_uri", "date", "payload_bytes", "payload_digest", "payload", "fields")
    captured = F.col("record_type").isin(*CAPTURED)
    responses = records.where(captured).groupBy("record_id").agg(F.first(response).alias("response"))
    others = records.where(F.col("record_type").isin("request", "metadata")).select(
        "record_id", "record_type", "concurrent_to", F.struct("record_id", "target_uri", "date", "fields").alias("r"))
    named = others.select(F.explode("concurrent_to").alias("capture"), "record_type", "record_id", "r")
    naming = records.where(captured).select(F.col("record_id").alias("capture"),
                                            F.explode("concurrent_to").alias("record_id"))
    linked = named.union(naming.join(others, "record_id").select("capture", "record_type", "record_id", "r"))
    beside = linked.groupBy("capture").agg(*[
        F.min_by("r", F.when(F.col("record_type") == kind, F.col("record_id"))).alias(kind)
        for kind in ("request", "metadata")])
    return responses.join(beside, F.col("record_id") == F.col("capture"), "left").drop("capture")
